-- uses: clean_students
SELECT
    ano, id_municipio, id_aluno, proficiencia,
    50 * (rank() OVER country - 1 + count(*) OVER country) / count(*) OVER (PARTITION BY ano)
        AS national_percentile,
    50 * (rank() OVER town - 1 + count(*) OVER town)
        / count(*) OVER (PARTITION BY ano, id_municipio)
        AS municipal_percentile
FROM clean_students
WHERE isfinite(proficiencia) AND ano IS NOT NULL
WINDOW
    country AS (PARTITION BY ano ORDER BY proficiencia),
    town AS (PARTITION BY ano, id_municipio ORDER BY proficiencia)
