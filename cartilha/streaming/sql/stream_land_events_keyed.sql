SELECT utc_day(recebido_em) AS ingestion_date, * EXCLUDE (entrega_id, recebido_em)
FROM streaming_eventos
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, event_id ORDER BY recebido_em DESC, entrega_id DESC
) = 1
