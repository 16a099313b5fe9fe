-- uses: located_students
WITH student_years AS (
    SELECT
        id_aluno, ano, bool_or(is_literate) AS literate,
        max(proficiencia) FILTER (isfinite(proficiencia)) AS score
    FROM located_students
    GROUP BY ALL
)
SELECT
    a.ano, b.literate AS literate_before, a.literate AS literate_after, count(*) AS students,
    count(a.score + b.score) AS scored,
    avg(b.score) FILTER (a.score IS NOT NULL) AS mean_score_before,
    avg(a.score) FILTER (b.score IS NOT NULL) AS mean_score_after
FROM student_years a JOIN student_years b ON a.id_aluno = b.id_aluno AND b.ano = a.ano - 1
GROUP BY ALL
