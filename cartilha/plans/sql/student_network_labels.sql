-- uses: student_labels
SELECT chave, valor, (SELECT count(*) FROM alunos WHERE rede = chave) AS row_count
FROM student_labels
WHERE nome_coluna = 'rede'
