-- uses: deliveries
WITH first_deliveries AS (
    SELECT DISTINCT ON (event_id, event_timestamp, uf_sigla, ano, taxa_alfabetizacao, meta_pactuada)
        *, taxa_alfabetizacao < meta_pactuada AS low
    FROM deliveries
    WHERE event_type = 'nova_medicao_desempenho'
        AND uf_sigla IS NOT NULL AND ano IS NOT NULL AND low IS NOT NULL
    ORDER BY arrived, entrega_id
)
SELECT entrega_id, uf_sigla, ano, lag(arrived, 2) OVER w AS started_at, arrived AS alert_at
FROM first_deliveries
WINDOW w AS (PARTITION BY uf_sigla, ano ORDER BY arrived, entrega_id)
QUALIFY low AND lag(low, 1) OVER w AND lag(low, 2) OVER w AND NOT lag(low, 3, false) OVER w
