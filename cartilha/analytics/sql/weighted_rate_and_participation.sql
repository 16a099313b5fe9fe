-- uses: located_students
SELECT
    id_municipio, ano, count(*) AS students,
        count(*) FILTER (presenca = 'Presente') AS present_students,
    100 * present_students / students AS participation, count(weight) AS respondents,
    100 * sum(weight * is_literate::INT) / sum(weight) AS weighted_rate,
    sum(weight * proficiencia) / sum(weight) AS weighted_score
FROM (
    SELECT *, CASE
        WHEN presenca = 'Presente' AND isfinite(proficiencia) AND isfinite(peso_aluno)
            AND peso_aluno > 0
        THEN peso_aluno
    END AS weight
    FROM located_students
)
GROUP BY id_municipio, ano
