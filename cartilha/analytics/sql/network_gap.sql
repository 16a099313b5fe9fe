-- uses: clean_students
SELECT
    id_municipio, ano, municipal_students, state_students,
    rounded_percent(municipal_literate, municipal_students) AS municipal_rate,
    rounded_percent(state_literate, state_students) AS state_rate,
    round(municipal_rate - state_rate, 2) AS gap
FROM (
    SELECT
        id_municipio, ano,
        count(*) FILTER (rede = 'Municipal') AS municipal_students,
        count(*) FILTER (rede = 'Estadual') AS state_students,
        count(*) FILTER (rede = 'Municipal' AND alfabetizado = 'Sim') AS municipal_literate,
        count(*) FILTER (rede = 'Estadual' AND alfabetizado = 'Sim') AS state_literate
    FROM clean_students
    GROUP BY ALL
)
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND municipal_students + state_students > 0
