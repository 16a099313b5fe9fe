-- uses: extract_students, extract_municipality_results, extract_state_results
-- uses: extract_municipality_targets, extract_state_targets, extract_national_targets
WITH missing AS (
    SELECT 'dados_alunos' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_students
    UNION ALL BY NAME
    SELECT 'municipio' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_municipality_results
    UNION ALL BY NAME
    SELECT 'uf' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_state_results
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_municipio' AS dataset,
        count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_municipality_targets
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_uf' AS dataset, count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_state_targets
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_brasil' AS dataset,
        count(*) - count(nullif(COLUMNS(*)::VARCHAR, 'nan'))
    FROM extract_national_targets
)
SELECT
    dataset, 'critical_nulls' AS check_name, column_names, violations,
    coalesce(violations, 0) = 0 AS passed
FROM missing
UNPIVOT INCLUDE NULLS (violations FOR column_names
    IN (id_municipio, ano, id_aluno, taxa_alfabetizacao))
