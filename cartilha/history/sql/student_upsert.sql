SELECT * EXCLUDE (extraido_em), utc_time(extraido_em) AS extraido_em
FROM (
    SELECT * REPLACE (
        municipality_key(id_municipio) AS id_municipio,
        nan_to_null(proficiencia) AS proficiencia,
        nan_to_null(peso_aluno) AS peso_aluno
    )
    FROM alunos_cargas
    WHERE id_aluno IS NOT NULL AND ano IS NOT NULL
) runs
QUALIFY row_number() OVER (
    PARTITION BY id_aluno, ano
    ORDER BY
        runs.extraido_em DESC, proficiencia DESC, id_municipio, id_escola, caderno, serie, rede,
        presenca, preenchimento_caderno, alfabetizado, peso_aluno
) = 1
