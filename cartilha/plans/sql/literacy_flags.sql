-- uses: clean_students
SELECT id_aluno, ano, alfabetizado, if(alfabetizado = 'Sim', 1, 0)::BIGINT AS alfabetizado_flag
FROM clean_students
