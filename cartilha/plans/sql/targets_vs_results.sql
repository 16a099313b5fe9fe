-- uses: rate_by_municipality, clean_municipality_targets
SELECT r.*, t.* EXCLUDE (id_municipio, ano)
FROM rate_by_municipality r
LEFT JOIN (SELECT DISTINCT id_municipio, ano, COLUMNS('^meta_') FROM clean_municipality_targets) t
    ON r.id_municipio IS NOT DISTINCT FROM t.id_municipio AND r.ano IS NOT DISTINCT FROM t.ano
