-- uses: clean_students
SELECT
    id_municipio, ano, rede, count(*) AS scored, avg(proficiencia) AS media_portugues,
    100 * count(*) FILTER (band <= 0) / scored AS proporcao_aluno_nivel_0,
    100 * count(*) FILTER (band = 1) / scored AS proporcao_aluno_nivel_1,
    100 * count(*) FILTER (band = 2) / scored AS proporcao_aluno_nivel_2,
    100 * count(*) FILTER (band = 3) / scored AS proporcao_aluno_nivel_3,
    100 * count(*) FILTER (band = 4) / scored AS proporcao_aluno_nivel_4,
    100 * count(*) FILTER (band = 5) / scored AS proporcao_aluno_nivel_5,
    100 * count(*) FILTER (band = 6) / scored AS proporcao_aluno_nivel_6,
    100 * count(*) FILTER (band = 7) / scored AS proporcao_aluno_nivel_7,
    100 * count(*) FILTER (band >= 8) / scored AS proporcao_aluno_nivel_8
FROM (SELECT *, floor((proficiencia - 625) / 25) AS band FROM clean_students)
WHERE isfinite(proficiencia)
GROUP BY id_municipio, ano, rede
