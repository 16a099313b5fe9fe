-- uses: municipality_names
SELECT
    ano, id_municipio, nome AS id_municipio_nome, s.valor AS serie, r.valor AS rede,
    m.* EXCLUDE (ano, id_municipio, serie, rede)
FROM municipio m
LEFT JOIN municipality_names USING (id_municipio)
LEFT JOIN dicionario s ON s.id_tabela = 'municipio' AND s.nome_coluna = 'serie'
    AND s.chave = m.serie
LEFT JOIN dicionario r ON r.id_tabela = 'municipio' AND r.nome_coluna = 'rede' AND r.chave = m.rede
