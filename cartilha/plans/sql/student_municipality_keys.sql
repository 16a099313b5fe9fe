SELECT id_aluno, ano, id_municipio AS raw_key, municipality_key(id_municipio) AS clean_key
FROM alunos
