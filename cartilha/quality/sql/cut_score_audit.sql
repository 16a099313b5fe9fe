-- uses: located_students
SELECT
    id_municipio, ano, count(*) AS scored, count(*) FILTER (proficiencia >= 743) AS passing,
    count(*) FILTER (is_literate AND proficiencia < 743) AS label_only,
    count(*) FILTER (NOT is_literate AND proficiencia >= 743) AS score_only,
    100 * passing / scored AS rate_by_cut
FROM located_students
WHERE isfinite(proficiencia)
GROUP BY id_municipio, ano
