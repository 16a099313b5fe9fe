SELECT
    code AS id_municipio, ano,
    count(*) FILTER (kind = 'student') AS student_rows,
    count(*) FILTER (kind = 'result') AS result_rows,
    count(*) FILTER (kind = 'target') AS target_rows,
    EXISTS (FROM diretorio_municipio d WHERE municipality_key(d.id_municipio) = code)
        AS in_directory,
    count(DISTINCT kind) = 3
        AND EXISTS (FROM diretorio_municipio d WHERE municipality_key(d.id_municipio) = code)
        AS is_complete
FROM (
    SELECT 'student', municipality_key(id_municipio), ano FROM alunos
    UNION ALL SELECT 'result', municipality_key(id_municipio), ano FROM municipio
    UNION ALL SELECT 'target', municipality_key(id_municipio), ano FROM meta_alfabetizacao_municipio
) entries (kind, code, ano)
WHERE code IS NOT NULL AND ano IS NOT NULL
GROUP BY code, ano
