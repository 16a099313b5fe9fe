-- uses: students_with_labels, municipality_names
SELECT ano, id_municipio, nome AS id_municipio_nome, a.* EXCLUDE (ano, id_municipio)
FROM students_with_labels a LEFT JOIN municipality_names USING (id_municipio)
