-- uses: students_with_match_status
SELECT * EXCLUDE (match_status), CASE
    WHEN id_municipio IS NULL OR ano IS NULL OR id_aluno IS NULL THEN 'missing_key'
    WHEN match_status = 'left_only' THEN 'orphan'
    WHEN count(*) OVER (PARTITION BY id_aluno, ano) > 1 THEN 'duplicate_key'
END AS reason
FROM students_with_match_status
QUALIFY reason IS NOT NULL
