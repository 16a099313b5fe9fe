-- uses: extract_municipality_results
SELECT *, '2026-12-01' AS _ingestion_date, 'basedosdados_batch' AS _source
FROM extract_municipality_results
