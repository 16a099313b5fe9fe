-- uses: clean_students
SELECT id_municipio, ano, list(proficiencia) FROM clean_students WHERE isfinite(proficiencia)
GROUP BY ALL
