-- uses: clean_snapshots, snapshot_calendar
WITH row_sets AS (
    SELECT ingestion_date, id_aluno, ano, list_sort(list(row(
        id_municipio, id_escola, caderno, serie, rede, presenca, preenchimento_caderno,
        alfabetizado, proficiencia, peso_aluno
    ))) AS members
    FROM clean_snapshots
    GROUP BY ALL
),
earlier AS (
    SELECT next_date AS ingestion_date, id_aluno, ano, members
    FROM row_sets JOIN snapshot_calendar USING (ingestion_date)
)
SELECT
    ingestion_date, id_aluno, ano, previous_date,
    CASE WHEN b.members IS NULL THEN 'added' WHEN a.members IS NULL THEN 'removed'
        ELSE 'changed' END
        AS change_type,
    coalesce(len(b.members), 0) AS rows_before,
    coalesce(len(a.members), 0) AS rows_after
FROM row_sets a
FULL JOIN earlier b USING (ingestion_date, id_aluno, ano)
JOIN snapshot_calendar USING (ingestion_date)
WHERE previous_date IS NOT NULL AND a.members IS DISTINCT FROM b.members
