-- uses: clean_students, municipality_states
SELECT *, coalesce(alfabetizado = 'Sim', false) AS is_literate
FROM clean_students LEFT JOIN municipality_states USING (id_municipio)
