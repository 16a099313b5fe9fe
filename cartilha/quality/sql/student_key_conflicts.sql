-- uses: clean_students
-- Inside a list, null counts as a distinct value.
SELECT id_aluno, ano, count(*) AS row_count, concat_ws(
    ',',
    CASE WHEN count(DISTINCT [id_municipio]) > 1 THEN 'id_municipio' END,
    CASE WHEN count(DISTINCT [id_municipio_nome]) > 1 THEN 'id_municipio_nome' END,
    CASE WHEN count(DISTINCT [id_escola]) > 1 THEN 'id_escola' END,
    CASE WHEN count(DISTINCT [caderno]) > 1 THEN 'caderno' END,
    CASE WHEN count(DISTINCT [serie]) > 1 THEN 'serie' END,
    CASE WHEN count(DISTINCT [rede]) > 1 THEN 'rede' END,
    CASE WHEN count(DISTINCT [presenca]) > 1 THEN 'presenca' END,
    CASE WHEN count(DISTINCT [preenchimento_caderno]) > 1 THEN 'preenchimento_caderno' END,
    CASE WHEN count(DISTINCT [alfabetizado]) > 1 THEN 'alfabetizado' END,
    CASE WHEN count(DISTINCT [proficiencia]) > 1 THEN 'proficiencia' END,
    CASE WHEN count(DISTINCT [peso_aluno]) > 1 THEN 'peso_aluno' END
) AS differing_columns
FROM clean_students
WHERE id_aluno IS NOT NULL AND ano IS NOT NULL
GROUP BY id_aluno, ano
HAVING row_count > 1
