-- uses: located_students, states, clean_municipality_results, clean_state_results, targets_long
WITH own_targets AS (
    SELECT geo_level, place, ano, max(target) AS target
    FROM targets_long
    WHERE ano = target_year
    GROUP BY ALL
)
SELECT * EXCLUDE (is_literate)
FROM located_students
LEFT JOIN (SELECT sigla_uf, regiao FROM states) USING (sigla_uf)
LEFT JOIN (
    SELECT
        id_municipio, ano, serie, rede,
        max(taxa_alfabetizacao) AS municipality_rate, max(media_portugues) AS municipality_score
    FROM clean_municipality_results
    GROUP BY ALL
) USING (id_municipio, ano, serie, rede)
LEFT JOIN (
    SELECT
        sigla_uf, ano, serie, rede,
        max(taxa_alfabetizacao) AS state_rate, max(media_portugues) AS state_score
    FROM clean_state_results
    GROUP BY ALL
) USING (sigla_uf, ano, serie, rede)
LEFT JOIN (
    SELECT place AS id_municipio, ano, target AS municipality_target
    FROM own_targets
    WHERE geo_level = 'municipality'
) USING (id_municipio, ano)
LEFT JOIN (
    SELECT place AS sigla_uf, ano, target AS state_target FROM own_targets WHERE geo_level = 'state'
) USING (sigla_uf, ano)
LEFT JOIN (
    SELECT ano, target AS national_target FROM own_targets WHERE geo_level = 'country'
) USING (ano)
