-- uses: deliveries
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    SELECT
        uf_sigla, lag(arrived) OVER (PARTITION BY uf_sigla ORDER BY arrived) AS silent_from,
        arrived AS silent_until
    FROM deliveries
    WHERE uf_sigla IS NOT NULL
)
WHERE silent_seconds > 3 * 3600
