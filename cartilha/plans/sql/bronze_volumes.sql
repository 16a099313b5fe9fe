-- uses: extract_students, extract_municipality_results, extract_state_results
-- uses: extract_municipality_targets, extract_state_targets, extract_national_targets
SELECT 'dados_alunos' AS entity, count(*) AS row_count, 13::BIGINT AS column_count
FROM extract_students
UNION ALL SELECT 'municipio', count(*), 16 FROM extract_municipality_results
UNION ALL SELECT 'uf', count(*), 16 FROM extract_state_results
UNION ALL SELECT 'meta_alfabetizacao_municipio', count(*), 14 FROM extract_municipality_targets
UNION ALL SELECT 'meta_alfabetizacao_uf', count(*), 13 FROM extract_state_targets
UNION ALL SELECT 'meta_alfabetizacao_brasil', count(*), 11 FROM extract_national_targets
UNION ALL SELECT 'streaming_eventos', count(*), 7 FROM streaming_eventos
