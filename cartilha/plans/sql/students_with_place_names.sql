-- uses: municipality_names
SELECT ano, id_municipio, nome AS id_municipio_nome, a.* EXCLUDE (ano, id_municipio)
FROM alunos a LEFT JOIN municipality_names USING (id_municipio)
