-- uses: clean_students
SELECT ano, rounded_percent(k, n) AS taxa_alfabetizacao_media
FROM (
    SELECT ano, count(*) FILTER (alfabetizado = 'Sim') AS k, count(*) AS n
    FROM clean_students
    GROUP BY ano
)
ORDER BY ano NULLS LAST
