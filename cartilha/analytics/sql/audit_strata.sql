SELECT municipality_key(id_municipio), ano, list(DISTINCT id_aluno ORDER BY id_aluno)
FROM alunos
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL AND id_aluno IS NOT NULL
GROUP BY ALL
