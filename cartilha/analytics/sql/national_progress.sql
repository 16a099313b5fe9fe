-- uses: rate_by_year
SELECT
    a.ano, a.taxa_alfabetizacao_media AS rate,
    round(rate - b.taxa_alfabetizacao_media, 2) AS rate_change,
    CASE
        WHEN rate_change >= 0.5 THEN 'progress'
        WHEN rate_change > -0.5 THEN 'stagnation'
        WHEN rate_change <= -0.5 THEN 'regression'
    END AS trend,
    target, round(rate - target, 2) AS gap
FROM rate_by_year a
LEFT JOIN rate_by_year b ON b.ano = a.ano - 1
LEFT JOIN (SELECT ano, max(target_of(ano)) AS target FROM meta_alfabetizacao_brasil GROUP BY 1) t
    ON t.ano = a.ano
WHERE a.ano IS NOT NULL
