WITH files AS (
    SELECT
        caminho,
        regexp_full_match(caminho, 'ingestion_date=[^/]*/evento_[^/]*\.json') AS counts,
        CASE WHEN json_valid(conteudo) THEN conteudo::JSON END AS j
    FROM arquivos_eventos
),
judged AS (
    SELECT *, CASE
        WHEN NOT counts THEN 'ignored'
        WHEN json_type(j) = 'OBJECT'
            AND coalesce(json_type(j, 'event_id'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, 'event_type'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, 'event_timestamp'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, 'uf_sigla'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(j, 'ano'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(j, 'taxa_alfabetizacao'), 'NULL')
                IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            AND coalesce(json_type(j, 'meta_pactuada'), 'NULL')
                IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'ok'
        ELSE 'unreadable'
    END AS status,
    CASE WHEN status = 'ok' THEN j END AS event
    FROM files
)
SELECT
    caminho, status,
    CASE WHEN counts THEN regexp_extract(caminho, '=([^/]*)/', 1) END AS ingestion_date,
    event ->> 'event_id' AS event_id,
    event ->> 'event_type' AS event_type,
    event ->> 'event_timestamp' AS event_timestamp,
    event ->> 'uf_sigla' AS uf_sigla,
    (event ->> 'ano')::BIGINT AS ano,
    (event ->> 'taxa_alfabetizacao')::DOUBLE AS taxa_alfabetizacao,
    (event ->> 'meta_pactuada')::DOUBLE AS meta_pactuada
FROM judged
