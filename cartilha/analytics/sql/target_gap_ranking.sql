-- uses: target_gap, municipality_states
SELECT
    ano, id_municipio, sigla_uf, gap, total_alunos, -gap * total_alunos / 100 AS students_short,
    row_number() OVER (PARTITION BY ano ORDER BY gap, total_alunos DESC, id_municipio)
        AS national_rank,
    row_number() OVER (PARTITION BY ano, sigla_uf ORDER BY gap, total_alunos DESC, id_municipio)
        AS state_rank
FROM target_gap LEFT JOIN municipality_states USING (id_municipio)
WHERE gap < 0
