-- uses: clean_students, clean_municipality_results
SELECT *, if(
    EXISTS (FROM clean_municipality_results r WHERE r.id_municipio IS NOT DISTINCT
        FROM s.id_municipio),
    'both',
    'left_only'
) AS match_status
FROM clean_students s
