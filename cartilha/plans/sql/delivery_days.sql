SELECT entrega_id, utc_time(recebido_em) AS recebido_em, utc_day(recebido_em) AS ingestion_date
FROM streaming_eventos
