-- uses: located_students, clean_state_results
SELECT
    sigla_uf, ano, rede, published_rate, scored, rounded_percent(k, scored) AS computed_rate,
    round(computed_rate - published_rate, 2) AS difference
FROM (
    SELECT DISTINCT sigla_uf, ano, rede, taxa_alfabetizacao AS published_rate
    FROM clean_state_results
    WHERE taxa_alfabetizacao IS NOT NULL
)
JOIN (
    SELECT sigla_uf, ano, rede, count(*) AS scored, count(*) FILTER (is_literate) AS k
    FROM located_students
    WHERE isfinite(proficiencia)
    GROUP BY ALL
) USING (sigla_uf, ano, rede)
