-- uses: extract_students, extract_municipality_results, extract_state_results
-- uses: extract_municipality_targets, extract_state_targets, extract_national_targets
WITH surplus (dataset, key_columns, exact_duplicates, key_duplicates) AS (
    SELECT
        'dados_alunos', 'id_aluno,ano', surplus_rows(t),
        count(*) - count(DISTINCT (id_aluno, ano))
    FROM extract_students t
    UNION ALL
    SELECT
        'municipio', 'ano,id_municipio,serie,rede', surplus_rows(t),
        count(*) - count(DISTINCT (ano, id_municipio, serie, rede))
    FROM extract_municipality_results t
    UNION ALL
    SELECT
        'uf', 'ano,sigla_uf,serie,rede', surplus_rows(t),
        count(*) - count(DISTINCT (ano, sigla_uf, serie, rede))
    FROM extract_state_results t
    UNION ALL
    SELECT
        'meta_alfabetizacao_municipio', 'ano,id_municipio,rede', surplus_rows(t),
        count(*) - count(DISTINCT (ano, id_municipio, rede))
    FROM extract_municipality_targets t
    UNION ALL
    SELECT
        'meta_alfabetizacao_uf', 'ano,sigla_uf,rede', surplus_rows(t),
        count(*) - count(DISTINCT (ano, sigla_uf, rede))
    FROM extract_state_targets t
    UNION ALL
    SELECT
        'meta_alfabetizacao_brasil', 'ano,rede', surplus_rows(t),
        count(*) - count(DISTINCT (ano, rede))
    FROM extract_national_targets t
)
SELECT
    dataset, check_name, if(check_name = 'key_duplicates', key_columns, '*') AS column_names,
    violations, violations = 0 AS passed
FROM surplus UNPIVOT (violations FOR check_name IN (exact_duplicates, key_duplicates))
