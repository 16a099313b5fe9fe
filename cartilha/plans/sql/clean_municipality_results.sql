-- uses: extract_municipality_results
SELECT DISTINCT
    ano, municipality_key(id_municipio) AS id_municipio, id_municipio_nome, serie, rede,
    nullif(COLUMNS('^(taxa|media|proporcao)_')::VARCHAR, 'nan')::DOUBLE
FROM extract_municipality_results
