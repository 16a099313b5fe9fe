-- uses: daily_snapshots
SELECT
    ingestion_date,
    row_number() OVER days AS day_number,
    lag(ingestion_date) OVER days AS previous_date,
    lead(ingestion_date) OVER days AS next_date
FROM (SELECT DISTINCT ingestion_date FROM daily_snapshots)
WINDOW days AS (ORDER BY ingestion_date)
