-- uses: clean_students
SELECT
    id_municipio, ano, count(*) AS students,
    count(*) FILTER (alfabetizado = 'Sim') AS literate, count(id_aluno) AS total_alunos
FROM clean_students
GROUP BY ALL
