-- uses: clean_students
SELECT id_municipio, ano, id_aluno, alfabetizado FROM clean_students
