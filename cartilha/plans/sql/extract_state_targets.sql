-- uses: state_names
SELECT ano, sigla_uf, nome AS sigla_uf_nome, t.* EXCLUDE (ano, sigla_uf)
FROM meta_alfabetizacao_uf t LEFT JOIN state_names USING (sigla_uf)
