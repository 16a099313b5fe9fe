-- uses: clean_students, rate_by_municipality
SELECT
    ano, id_municipio, id_escola, students, rounded_percent(k, students) AS rate,
    rank() OVER (PARTITION BY ano, id_municipio ORDER BY rate DESC) AS school_rank,
    count(*) OVER (PARTITION BY ano, id_municipio) AS ranked_schools,
    round(rate - taxa_alfabetizacao_calculada, 2) AS difference
FROM (
    SELECT ano, id_municipio, id_escola, count(*) AS students,
        count(*) FILTER (alfabetizado = 'Sim') AS k
    FROM clean_students
    WHERE id_escola IS NOT NULL
    GROUP BY ALL
    HAVING students >= 10
)
JOIN rate_by_municipality USING (id_municipio, ano)
