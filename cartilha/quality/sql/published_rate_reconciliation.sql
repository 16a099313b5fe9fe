-- uses: clean_students, clean_municipality_results
SELECT
    id_municipio, ano, rede, published_rate, scored, rounded_percent(k, scored) AS computed_rate,
    round(computed_rate - published_rate, 2) AS difference
FROM (
    SELECT DISTINCT id_municipio, ano, rede, taxa_alfabetizacao AS published_rate
    FROM clean_municipality_results
    WHERE taxa_alfabetizacao IS NOT NULL
)
JOIN (
    SELECT id_municipio, ano, rede, count(*) AS scored, count(*) FILTER (alfabetizado = 'Sim') AS k
    FROM clean_students
    WHERE isfinite(proficiencia)
    GROUP BY ALL
) USING (id_municipio, ano, rede)
