-- uses: clean_students, clean_municipality_results, clean_state_results
-- uses: clean_municipality_targets, clean_state_targets
SELECT
    dataset, reference_dataset, 'referential_integrity' AS check_name, column_names, violations,
    coalesce(violations = 0, false) AS passed
FROM (
    SELECT 'dados_alunos', 'municipio', 'id_municipio', count(*)
    FROM clean_students a
    ANTI JOIN clean_municipality_results b ON a.id_municipio IS NOT DISTINCT FROM b.id_municipio
    UNION ALL
    SELECT 'dados_alunos', 'meta_alfabetizacao_municipio', 'id_municipio', count(*)
    FROM clean_students a
    ANTI JOIN clean_municipality_targets b ON a.id_municipio IS NOT DISTINCT FROM b.id_municipio
    UNION ALL
    SELECT 'meta_alfabetizacao_municipio', 'municipio', 'id_municipio', count(*)
    FROM clean_municipality_targets a
    ANTI JOIN clean_municipality_results b ON a.id_municipio IS NOT DISTINCT FROM b.id_municipio
    UNION ALL
    SELECT 'meta_alfabetizacao_uf', 'uf', 'sigla_uf', count(*)
    FROM clean_state_targets a
    ANTI JOIN clean_state_results b ON a.sigla_uf IS NOT DISTINCT FROM b.sigla_uf
    UNION ALL
    SELECT 'dados_alunos', 'uf', 'sigla_uf', NULL
) checks (dataset, reference_dataset, column_names, violations)
