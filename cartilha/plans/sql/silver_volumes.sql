-- uses: clean_students, clean_municipality_results, clean_state_results
-- uses: clean_municipality_targets, clean_state_targets, clean_national_targets, clean_events
SELECT 'dados_alunos' AS entity, count(*) AS row_count FROM clean_students
UNION ALL SELECT 'municipio', count(*) FROM clean_municipality_results
UNION ALL SELECT 'uf', count(*) FROM clean_state_results
UNION ALL SELECT 'meta_alfabetizacao_municipio', count(*) FROM clean_municipality_targets
UNION ALL SELECT 'meta_alfabetizacao_uf', count(*) FROM clean_state_targets
UNION ALL SELECT 'meta_alfabetizacao_brasil', count(*) FROM clean_national_targets
UNION ALL SELECT 'streaming_eventos', count(*) FROM clean_events
