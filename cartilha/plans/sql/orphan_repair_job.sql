-- uses: clean_students, orphan_successor_codes, municipality_states
WITH overlap AS (
    SELECT o.id_municipio AS orphan_code, k.id_municipio AS known_code, count(*) AS shared_schools
    FROM municipality_schools o JOIN municipality_schools k USING (id_escola)
    WHERE k.id_municipio IN (SELECT id_municipio FROM clean_municipality_results)
    GROUP BY 1, 2
),
repairs AS (
    SELECT orphan_code, successor_code
    FROM orphan_successor_codes JOIN overlap USING (orphan_code, shared_schools)
    WHERE regexp_full_match(orphan_code, '[0-9]{7}') AND orphan_code <> '0000000'
        AND orphan_code NOT IN (SELECT id_municipio FROM municipality_states)
        AND 2 * shared_schools > schools
    GROUP BY ALL
    HAVING count(*) = 1
),
counts AS (
    SELECT
        coalesce(successor_code, id_municipio) AS code, ano, count(*) AS students,
        count(*) FILTER (alfabetizado = 'Sim') AS literate, count(id_aluno) AS total_alunos,
        count(successor_code) AS recoded_rows
    FROM clean_students LEFT JOIN repairs ON id_municipio = orphan_code
    GROUP BY 1, 2
)
SELECT
    code AS id_municipio, ano, rounded_percent(literate, students) AS taxa_alfabetizacao_calculada,
    total_alunos, recoded_rows, orphan_code IS NOT NULL AS still_orphan
FROM counts LEFT JOIN orphan_successor_codes ON code = orphan_code
