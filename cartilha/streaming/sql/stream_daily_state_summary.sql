-- uses: distinct_events
SELECT
    utc_day(event_time) AS event_day, uf_sigla, event_type, count(*) AS event_count,
    avg(taxa_alfabetizacao) AS mean_rate, avg(meta_pactuada) AS mean_target,
    count(*) FILTER (taxa_alfabetizacao < meta_pactuada) AS below_target
FROM distinct_events
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3
