-- uses: extract_state_results
SELECT DISTINCT
    ano, state_key(sigla_uf) AS sigla_uf, sigla_uf_nome, serie, rede,
    nullif(COLUMNS('^(taxa|media|proporcao)_')::VARCHAR, 'nan')::DOUBLE
FROM extract_state_results
