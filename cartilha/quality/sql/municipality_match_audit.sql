-- uses: students_with_match_status
SELECT id_municipio, match_status, count(*) AS row_count
FROM students_with_match_status GROUP BY ALL
