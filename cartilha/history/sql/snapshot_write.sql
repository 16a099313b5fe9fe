-- uses: daily_snapshots
SELECT * RENAME (ingestion_date AS _ingestion_date), 'basedosdados_batch' AS _source
FROM daily_snapshots
