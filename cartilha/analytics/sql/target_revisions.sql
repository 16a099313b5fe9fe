-- uses: targets_long
SELECT
    *, lag(ano) OVER editions AS previous_edition, lag(target) OVER editions AS previous_target,
    round(target - previous_target, 2) AS revision
FROM (
    SELECT geo_level, place, rede, target_year, ano, max(target) AS target
    FROM targets_long
    WHERE ano IS NOT NULL AND (place IS NOT NULL OR geo_level = 'country')
    GROUP BY ALL
)
WINDOW editions AS (PARTITION BY geo_level, place, rede, target_year ORDER BY ano)
QUALIFY target <> previous_target
