SELECT DISTINCT municipality_key(id_municipio) AS id_municipio, id_escola FROM alunos
