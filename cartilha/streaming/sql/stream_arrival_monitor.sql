-- uses: deliveries
SELECT
    date_trunc('hour', arrived) AS arrival_hour, count(*) AS deliveries,
    count(*) - count(delay) AS untimed, count(*) FILTER (delay > 3600) AS late,
    count(*) FILTER (delay < 0) AS early, max(delay) AS max_delay_seconds
FROM (SELECT arrived, (epoch_us(arrived) - epoch_us(event_time)) / 1e6 AS delay FROM deliveries)
GROUP BY 1
