SELECT id_municipio, ano, rounded_percent(k, n) AS scored_percent
FROM (
    SELECT
        municipality_key(id_municipio) AS id_municipio, ano,
        count(*) FILTER (isfinite(proficiencia)) AS k, count(*) AS n
    FROM alunos
    GROUP BY 1, 2
)
