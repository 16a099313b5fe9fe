SELECT ano, rede, count(*) AS student_rows, count(DISTINCT id_escola) AS schools
FROM alunos
GROUP BY ALL
