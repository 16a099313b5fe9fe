SELECT * EXCLUDE (entrega_id, recebido_em), utc_day(recebido_em) AS ingestion_date
FROM streaming_eventos
