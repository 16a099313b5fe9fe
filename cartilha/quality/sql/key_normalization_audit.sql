SELECT *, count(*) AS row_count
FROM (
    SELECT 'alunos', id_municipio, municipality_key(id_municipio) FROM alunos
    UNION ALL SELECT 'municipio', id_municipio, municipality_key(id_municipio) FROM municipio
    UNION ALL
    SELECT 'meta_alfabetizacao_municipio', id_municipio, municipality_key(id_municipio)
    FROM meta_alfabetizacao_municipio
    UNION ALL SELECT 'uf', sigla_uf, state_key(sigla_uf) FROM uf
    UNION ALL SELECT 'meta_alfabetizacao_uf', sigla_uf, state_key(sigla_uf)
    FROM meta_alfabetizacao_uf
    UNION ALL SELECT 'streaming_eventos', uf_sigla, state_key(uf_sigla) FROM streaming_eventos
) spellings (source_table, raw_key, clean_key)
WHERE raw_key <> clean_key
GROUP BY ALL
