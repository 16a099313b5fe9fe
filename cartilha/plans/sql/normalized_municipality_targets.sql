-- uses: extract_municipality_targets
SELECT
    ano, municipality_key(id_municipio) AS id_municipio, id_municipio_nome, rede,
    nullif(COLUMNS('^(taxa|meta)_')::VARCHAR, 'nan')::DOUBLE, nivel_alfabetizacao,
    nan_to_null(percentual_participacao) AS percentual_participacao
FROM extract_municipality_targets
