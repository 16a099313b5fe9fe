-- uses: deliveries, states
SELECT entrega_id, failed_field IS NULL AS accepted, failed_field
FROM (
    SELECT entrega_id, CASE
        WHEN coalesce(event_id, '') = '' THEN 'event_id'
        WHEN coalesce(event_type, '') NOT IN (
            'atualizacao_indicador_municipio', 'atualizacao_meta_municipio',
                'nova_medicao_desempenho'
        ) THEN 'event_type'
        WHEN event_time IS NULL THEN 'event_timestamp'
        WHEN NOT EXISTS (FROM states WHERE sigla_uf = uf_sigla) THEN 'uf_sigla'
        WHEN ano IS NULL THEN 'ano'
        WHEN coalesce(taxa_alfabetizacao, -1) NOT BETWEEN 0 AND 100 THEN 'taxa_alfabetizacao'
        WHEN coalesce(meta_pactuada, -1) NOT BETWEEN 0 AND 100 THEN 'meta_pactuada'
    END AS failed_field
    FROM deliveries
)
