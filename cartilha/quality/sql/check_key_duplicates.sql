-- uses: clean_students, clean_municipality_results, clean_state_results
-- uses: clean_municipality_targets, clean_state_targets, clean_national_targets
SELECT dataset, 'key_duplicates' AS check_name, column_names, violations, violations = 0 AS passed
FROM (
    SELECT 'dados_alunos', 'id_aluno,ano', count(*) - count(DISTINCT (id_aluno, ano))
    FROM clean_students
    UNION ALL
    SELECT
        'municipio', 'ano,id_municipio,serie,rede',
        count(*) - count(DISTINCT (ano, id_municipio, serie, rede))
    FROM clean_municipality_results
    UNION ALL
    SELECT 'uf', 'ano,sigla_uf,serie,rede', count(*) - count(DISTINCT (ano, sigla_uf, serie, rede))
    FROM clean_state_results
    UNION ALL
    SELECT
        'meta_alfabetizacao_municipio', 'ano,id_municipio,rede',
        count(*) - count(DISTINCT (ano, id_municipio, rede))
    FROM clean_municipality_targets
    UNION ALL
    SELECT 'meta_alfabetizacao_uf', 'ano,sigla_uf,rede',
        count(*) - count(DISTINCT (ano, sigla_uf, rede))
    FROM clean_state_targets
    UNION ALL
    SELECT 'meta_alfabetizacao_brasil', 'ano,rede', count(*) - count(DISTINCT (ano, rede))
    FROM clean_national_targets
) checks (dataset, column_names, violations)
