-- uses: daily_snapshots, snapshot_calendar, student_labels, municipality_names
WITH cleaned AS (
    SELECT DISTINCT
        ingestion_date, ano, municipality_key(id_municipio) AS id_municipio, nome, id_escola,
        id_aluno, caderno, s.valor AS serie, r.valor AS rede, p.valor AS presenca,
        c.valor AS preenchimento_caderno, l.valor AS alfabetizado,
        nan_to_null(proficiencia) AS proficiencia, nan_to_null(peso_aluno) AS peso_aluno
    FROM daily_snapshots a
    LEFT JOIN municipality_names USING (id_municipio)
    LEFT JOIN student_labels s ON s.nome_coluna = 'serie' AND s.chave = a.serie
    LEFT JOIN student_labels r ON r.nome_coluna = 'rede' AND r.chave = a.rede
    LEFT JOIN student_labels p ON p.nome_coluna = 'presenca' AND p.chave = a.presenca
    LEFT JOIN student_labels c
        ON c.nome_coluna = 'preenchimento_caderno' AND c.chave = a.preenchimento_caderno
    LEFT JOIN student_labels l ON l.nome_coluna = 'alfabetizado' AND l.chave = a.alfabetizado
),
counts AS (
    SELECT
        ingestion_date, id_municipio, ano, count(*) FILTER (alfabetizado = 'Sim') AS k,
            count(*) AS n,
        count(id_aluno) AS total
    FROM cleaned
    GROUP BY ALL
),
later AS (SELECT *, rounded_percent(k, n) AS rate FROM counts),
earlier AS (FROM later JOIN snapshot_calendar USING (ingestion_date) WHERE next_date IS NOT NULL)
SELECT
    coalesce(a.ingestion_date, b.next_date) AS ingestion_date,
    coalesce(a.id_municipio, b.id_municipio) AS id_municipio,
    coalesce(a.ano, b.ano) AS ano,
    CASE WHEN b.n IS NULL THEN 'insert' WHEN a.n IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    a.rate AS taxa_alfabetizacao_calculada, a.total AS total_alunos,
    b.rate AS previous_rate, b.total AS previous_total
FROM later a
FULL JOIN earlier b
    ON a.ingestion_date = b.next_date
    AND a.id_municipio IS NOT DISTINCT FROM b.id_municipio
    AND a.ano IS NOT DISTINCT FROM b.ano
WHERE a.rate IS DISTINCT FROM b.rate OR a.total IS DISTINCT FROM b.total
