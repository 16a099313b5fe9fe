-- uses: municipal_counts, municipality_states
WITH towns AS (
    SELECT
        sigla_uf, id_municipio, ano, 100 * literate / students AS rate,
        students / sum(students) OVER (PARTITION BY sigla_uf, ano) AS weight
    FROM municipal_counts JOIN municipality_states USING (id_municipio)
),
totals AS (SELECT sigla_uf, ano, sum(weight * rate) AS rate FROM towns GROUP BY ALL),
progress AS (
    SELECT a.sigla_uf, a.ano, sum((a.weight + b.weight) / 2 * (a.rate - b.rate)) AS points
    FROM towns a JOIN towns b ON a.id_municipio = b.id_municipio AND b.ano = a.ano - 1
    GROUP BY ALL
)
SELECT
    a.sigla_uf, a.ano, a.rate, a.rate - b.rate AS rate_change, coalesce(points, 0) AS within_change,
    rate_change - within_change AS composition_change
FROM totals a
JOIN totals b ON a.sigla_uf = b.sigla_uf AND b.ano = a.ano - 1
LEFT JOIN progress p ON a.sigla_uf = p.sigla_uf AND a.ano = p.ano
