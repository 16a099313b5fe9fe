SELECT DISTINCT
    ano, rede,
    nullif(COLUMNS('^(taxa|meta|percentual)_')::VARCHAR, 'nan')::DOUBLE
FROM meta_alfabetizacao_brasil
