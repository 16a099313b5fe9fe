-- uses: rate_by_municipality
SELECT * FROM rate_by_municipality ORDER BY ano NULLS LAST, id_municipio NULLS LAST
