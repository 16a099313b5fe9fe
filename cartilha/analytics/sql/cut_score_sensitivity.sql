-- uses: located_students
SELECT
    sigla_uf, ano, cut_score, count(*) AS scored,
    count(*) FILTER (proficiencia >= cut_score) AS passing, 100 * passing / scored AS rate
FROM (SELECT *, unnest(range(693, 794, 5)) AS cut_score FROM located_students)
WHERE isfinite(proficiencia)
GROUP BY sigla_uf, ano, cut_score
