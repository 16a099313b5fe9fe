-- uses: located_students
SELECT
    sigla_uf, ano, count(*) AS respondents,
    min(proficiencia) FILTER (reached >= 0.10 - 1e-9) AS p10,
    min(proficiencia) FILTER (reached >= 0.25 - 1e-9) AS p25,
    min(proficiencia) FILTER (reached >= 0.50 - 1e-9) AS p50,
    min(proficiencia) FILTER (reached >= 0.75 - 1e-9) AS p75,
    min(proficiencia) FILTER (reached >= 0.90 - 1e-9) AS p90
FROM (
    SELECT
        *,
        sum(peso_aluno) OVER (PARTITION BY sigla_uf, ano ORDER BY proficiencia)
            / sum(peso_aluno) OVER (PARTITION BY sigla_uf, ano) AS reached
    FROM located_students
    WHERE isfinite(proficiencia) AND isfinite(peso_aluno) AND peso_aluno > 0
)
GROUP BY sigla_uf, ano
