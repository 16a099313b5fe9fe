-- uses: municipal_rates
SELECT
    id_municipio, min(ano) AS first_year, max(ano) AS last_year, count(*) AS stalled_years,
    max(previous_rate) AS start_rate, min(rate) AS end_rate
FROM (
    SELECT
        a.*, b.rate AS previous_rate, coalesce(a.rate <= b.rate, false) AS stalled,
        count(*) FILTER (NOT stalled) OVER (PARTITION BY a.id_municipio ORDER BY a.ano) AS series
    FROM municipal_rates a
    LEFT JOIN municipal_rates b ON a.id_municipio = b.id_municipio AND b.ano = a.ano - 1
)
WHERE stalled
GROUP BY id_municipio, series
HAVING stalled_years >= 2
