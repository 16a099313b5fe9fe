SELECT
    dataset, 'exact_duplicates' AS check_name, '*' AS column_names, violations,
    violations = 0 AS passed
FROM (
    SELECT 'alunos', surplus_rows(t) FROM alunos t
    UNION ALL SELECT 'municipio', surplus_rows(t) FROM municipio t
    UNION ALL SELECT 'uf', surplus_rows(t) FROM uf t
    UNION ALL
    SELECT 'meta_alfabetizacao_municipio', surplus_rows(t) FROM meta_alfabetizacao_municipio t
    UNION ALL SELECT 'meta_alfabetizacao_uf', surplus_rows(t) FROM meta_alfabetizacao_uf t
    UNION ALL SELECT 'meta_alfabetizacao_brasil', surplus_rows(t) FROM meta_alfabetizacao_brasil t
) checks (dataset, violations)
