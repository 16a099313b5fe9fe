-- uses: municipality_names
SELECT ano, id_municipio, nome AS id_municipio_nome, t.* EXCLUDE (ano, id_municipio)
FROM meta_alfabetizacao_municipio t LEFT JOIN municipality_names USING (id_municipio)
