-- uses: clean_students, clean_municipality_results, clean_state_results
-- uses: clean_municipality_targets, clean_state_targets, clean_national_targets, clean_events
WITH shares AS (
    SELECT 'dados_alunos' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE) FROM clean_students
    UNION ALL BY NAME
    SELECT 'municipio' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE) FROM clean_municipality_results
    UNION ALL BY NAME
    SELECT 'uf' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE) FROM clean_state_results
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_municipio' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE)
    FROM clean_municipality_targets
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_uf' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE)
    FROM clean_state_targets
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_brasil' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE)
    FROM clean_national_targets
    UNION ALL BY NAME
    SELECT 'streaming_eventos' AS entity, avg((COLUMNS(*) IS NULL)::DOUBLE) FROM clean_events
)
SELECT entity, column_name, rounded_percent(fraction, 1) AS null_percent
FROM shares UNPIVOT (fraction FOR column_name IN (COLUMNS(* EXCLUDE (entity))))
WHERE null_percent > 0
