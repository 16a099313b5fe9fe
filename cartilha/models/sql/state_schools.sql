-- uses: located_students
SELECT sigla_uf, ano, list([literate, students])
FROM (
    SELECT sigla_uf, ano, count(*) FILTER (is_literate) AS literate, count(*) AS students
    FROM located_students
    WHERE id_escola IS NOT NULL AND ano IS NOT NULL
    GROUP BY sigla_uf, ano, id_escola
)
GROUP BY ALL
