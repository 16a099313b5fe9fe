-- uses: located_students, states
SELECT *, rounded_percent(literate, students) AS rate
FROM (
    SELECT
        CASE grouping(regiao, sigla_uf, id_municipio)
            WHEN 0 THEN 'municipality' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'country'
        END AS geo_level,
        ano, regiao, sigla_uf, id_municipio, count(*) AS students,
        count(*) FILTER (is_literate) AS literate
    FROM located_students LEFT JOIN states USING (sigla_uf)
    GROUP BY ano, ROLLUP (regiao, sigla_uf, id_municipio)
)
