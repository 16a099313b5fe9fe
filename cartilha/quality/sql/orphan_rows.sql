-- uses: students_with_match_status
SELECT * EXCLUDE (match_status) FROM students_with_match_status WHERE match_status = 'left_only'
