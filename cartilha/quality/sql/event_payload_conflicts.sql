-- uses: deliveries
-- Inside a list, null counts as a distinct value.
SELECT
    event_id, sum(copies)::BIGINT AS deliveries, count(*) AS versions,
    min(first_arrival) AS first_version_at, max(first_arrival) AS last_version_at,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [event_type]) > 1 THEN 'event_type' END,
        CASE WHEN count(DISTINCT [event_timestamp]) > 1 THEN 'event_timestamp' END,
        CASE WHEN count(DISTINCT [uf_sigla]) > 1 THEN 'uf_sigla' END,
        CASE WHEN count(DISTINCT [ano]) > 1 THEN 'ano' END,
        CASE WHEN count(DISTINCT [taxa_alfabetizacao]) > 1 THEN 'taxa_alfabetizacao' END,
        CASE WHEN count(DISTINCT [meta_pactuada]) > 1 THEN 'meta_pactuada' END
    ) AS differing_columns
FROM (
    SELECT * EXCLUDE (entrega_id, arrived), count(*) AS copies, min(arrived) AS first_arrival
    FROM deliveries
    WHERE event_id <> ''
    GROUP BY ALL
)
GROUP BY event_id
HAVING versions > 1
