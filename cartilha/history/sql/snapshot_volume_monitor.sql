-- uses: daily_snapshots
SELECT
    ingestion_date, runs, row_count, all_rows - row_count AS replaced_rows,
    lag(row_count) OVER (ORDER BY ingestion_date) AS previous_count,
    100 * (row_count - previous_count) / previous_count AS change_percent,
    coalesce(5 * row_count < 4 * previous_count, false) AS alert
FROM (
    SELECT utc_day(extraido_em) AS ingestion_date, count(DISTINCT extraido_em) AS runs,
        count(*) AS all_rows
    FROM alunos_cargas
    GROUP BY 1
)
JOIN (SELECT ingestion_date, count(*) AS row_count FROM daily_snapshots GROUP BY 1)
    USING (ingestion_date)
