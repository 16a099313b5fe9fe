-- uses: student_labels, municipality_names
WITH used AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM alunos UNPIVOT (
        raw_value FOR column_name
        IN (id_municipio, serie, rede, presenca, preenchimento_caderno, alfabetizado)
    )
    GROUP BY ALL
),
matched AS (
    SELECT *, if(
        column_name = 'id_municipio',
        (SELECT count(*) FROM municipality_names WHERE id_municipio = raw_value),
        (SELECT count(*) FROM student_labels WHERE nome_coluna = column_name AND chave = raw_value)
    ) AS match_count
    FROM used
)
SELECT
    column_name, raw_value, if(match_count = 0, 'unknown', 'multiplied') AS problem, match_count,
    row_count
FROM matched
WHERE match_count <> 1
