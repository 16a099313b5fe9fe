-- uses: clean_students
WITH checks (check_name, column_names, violations) AS (
    SELECT 'exact_duplicates', '*', count(*) - count(DISTINCT s) FROM clean_students s
    UNION ALL
    SELECT 'key_duplicates', 'id_aluno,ano', count(*) - count(DISTINCT (id_aluno, ano))
    FROM clean_students
    UNION ALL SELECT 'critical_nulls', 'id_municipio', count(*) - count(id_municipio)
    FROM clean_students
    UNION ALL SELECT 'critical_nulls', 'ano', count(*) - count(ano) FROM clean_students
    UNION ALL SELECT 'critical_nulls', 'id_aluno', count(*) - count(id_aluno) FROM clean_students
)
SELECT 'alfabetizacao_integrado' AS dataset, *, violations = 0 AS passed FROM checks
UNION ALL
SELECT
    'alfabetizacao_integrado', if(check_name = 'critical_nulls', 'nulls_verdict',
        'duplicates_verdict'),
    '*', NULL, bool_and(violations = 0)
FROM checks
GROUP BY 2
