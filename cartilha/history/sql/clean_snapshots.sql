-- uses: daily_snapshots
SELECT DISTINCT * REPLACE (
    municipality_key(id_municipio) AS id_municipio,
    nan_to_null(proficiencia) AS proficiencia,
    nan_to_null(peso_aluno) AS peso_aluno
)
FROM daily_snapshots
WHERE id_aluno IS NOT NULL AND ano IS NOT NULL
