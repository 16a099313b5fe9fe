-- uses: state_names
SELECT
    ano, sigla_uf, nome AS sigla_uf_nome, s.valor AS serie, r.valor AS rede,
    u.* EXCLUDE (ano, sigla_uf, serie, rede)
FROM uf u
LEFT JOIN state_names USING (sigla_uf)
LEFT JOIN dicionario s ON s.id_tabela = 'uf' AND s.nome_coluna = 'serie' AND s.chave = u.serie
LEFT JOIN dicionario r ON r.id_tabela = 'uf' AND r.nome_coluna = 'rede' AND r.chave = u.rede
