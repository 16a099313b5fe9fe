SELECT id_municipio, ano, avg(COLUMNS('^proporcao_'))
FROM (
    SELECT DISTINCT municipality_key(id_municipio) AS id_municipio, ano, COLUMNS('^proporcao_')
    FROM municipio
    WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND isfinite(COLUMNS('^proporcao_'))
)
GROUP BY ALL
