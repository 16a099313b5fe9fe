SELECT * EXCLUDE (extraido_em), utc_day(extraido_em) AS ingestion_date
FROM alunos_cargas
QUALIFY extraido_em = max(extraido_em) OVER (PARTITION BY ingestion_date)
