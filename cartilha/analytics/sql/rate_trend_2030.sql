-- uses: municipal_rates, clean_municipality_targets
SELECT
    id_municipio, year_count, slope, projected_rate, target,
    CASE WHEN last_year < 2030 THEN (target - last_rate) / (2030 - last_year) END AS required_slope,
    projected_rate >= target - 0.000001 AS on_track
FROM (
    SELECT
        id_municipio, count(*) AS year_count, regr_slope(rate, ano) AS slope,
        least(100, greatest(0, regr_intercept(rate, ano - 2030))) AS projected_rate,
        max(ano) AS last_year, arg_max(rate, ano) AS last_rate
    FROM municipal_rates
    GROUP BY id_municipio
    HAVING year_count >= 3
)
LEFT JOIN (
    SELECT id_municipio, last(meta_alfabetizacao_2030 ORDER BY ano, meta_alfabetizacao_2030)
        AS target
    FROM clean_municipality_targets
    WHERE ano IS NOT NULL AND meta_alfabetizacao_2030 IS NOT NULL
    GROUP BY id_municipio
) USING (id_municipio)
