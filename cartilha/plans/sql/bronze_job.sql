-- uses: bronze_volumes
SELECT entity, '2026-12-01' AS ingestion_date, row_count, column_count + 2 AS column_count
FROM bronze_volumes
WHERE entity <> 'streaming_eventos'
