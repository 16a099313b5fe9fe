-- uses: distinct_events
SELECT
    event_time::DATE - to_days(days_back::INT) AS window_start, uf_sigla, ano,
    count(*) AS measurements, avg(taxa_alfabetizacao) AS mean_rate,
    min(taxa_alfabetizacao) AS min_rate, max(taxa_alfabetizacao) AS max_rate
FROM (SELECT *, unnest(range(7)) AS days_back FROM distinct_events)
WHERE event_type = 'nova_medicao_desempenho' AND event_time IS NOT NULL
    AND uf_sigla IS NOT NULL AND ano IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
GROUP BY 1, 2, 3
