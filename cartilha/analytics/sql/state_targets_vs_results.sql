-- uses: located_students, target_gap, municipality_states, state_year_targets
SELECT
    sigla_uf, ano, students, rounded_percent(k, students) AS rate, target,
    round(rate - target, 2) AS gap, municipalities_with_target, municipalities_met
FROM (
    SELECT sigla_uf, ano, count(*) AS students, count(*) FILTER (is_literate) AS k
    FROM located_students
    GROUP BY ALL
)
JOIN (
    SELECT
        sigla_uf, ano, count(target) AS municipalities_with_target,
        count(*) FILTER (met) AS municipalities_met
    FROM target_gap JOIN municipality_states USING (id_municipio)
    GROUP BY ALL
) USING (sigla_uf, ano)
LEFT JOIN state_year_targets USING (sigla_uf, ano)
