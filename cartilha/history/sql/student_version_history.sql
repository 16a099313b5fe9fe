-- uses: clean_snapshots, snapshot_calendar
SELECT * EXCLUDE (series)
FROM (
    SELECT
        * EXCLUDE (ingestion_date, next_date),
        min(ingestion_date) AS valid_from,
        last(next_date ORDER BY ingestion_date) AS valid_to
    FROM (
        SELECT s.*, next_date, day_number - row_number() OVER (
            PARTITION BY
                ano, id_municipio, id_escola, id_aluno, caderno, serie, rede, presenca,
                preenchimento_caderno, alfabetizado, proficiencia, peso_aluno
            ORDER BY day_number
        ) AS series
        FROM clean_snapshots s JOIN snapshot_calendar USING (ingestion_date)
    )
    GROUP BY ALL
)
