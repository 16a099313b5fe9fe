-- uses: extract_students
SELECT DISTINCT * REPLACE (
    municipality_key(id_municipio) AS id_municipio,
    nan_to_null(proficiencia) AS proficiencia,
    nan_to_null(peso_aluno) AS peso_aluno
)
FROM extract_students
