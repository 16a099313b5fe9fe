-- uses: event_file_compaction
SELECT * EXCLUDE (caminho, status, ingestion_date) FROM event_file_compaction WHERE status = 'ok'
