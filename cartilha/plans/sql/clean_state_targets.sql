-- uses: extract_state_targets
SELECT DISTINCT
    ano, state_key(sigla_uf) AS sigla_uf, sigla_uf_nome, rede,
    nullif(COLUMNS('^(taxa|meta|percentual)_')::VARCHAR, 'nan')::DOUBLE
FROM extract_state_targets
