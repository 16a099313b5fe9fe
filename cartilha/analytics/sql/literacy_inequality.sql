-- uses: municipal_rates, municipality_states
WITH weighted AS (
    SELECT sigla_uf, ano, rate, total_alunos AS weight
    FROM municipal_rates LEFT JOIN municipality_states USING (id_municipio)
    WHERE total_alunos > 0
),
compared AS (
    SELECT *, (
        SELECT sum(b.weight * abs(a.rate - b.rate))
        FROM weighted b
        WHERE a.ano = b.ano AND a.sigla_uf IS NOT DISTINCT FROM b.sigla_uf
    ) AS distance
    FROM weighted a
)
SELECT
    sigla_uf, ano, count(*) AS municipalities, sum(weight * rate) / sum(weight) AS mean_rate,
    min(rate) AS min_rate, max(rate) AS max_rate,
    sum(weight * distance) / (2 * sum(weight) * sum(weight) * nullif(mean_rate, 0)) AS gini
FROM compared
GROUP BY sigla_uf, ano
