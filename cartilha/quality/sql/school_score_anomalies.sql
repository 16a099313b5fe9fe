-- uses: clean_students
WITH school_years AS (
    SELECT id_escola, ano, count(*) AS scored, avg(proficiencia) AS mean_score
    FROM clean_students
    WHERE isfinite(proficiencia)
    GROUP BY ALL
    HAVING scored >= 10
),
changes AS (
    SELECT a.*, a.mean_score - b.mean_score AS score_change
    FROM school_years a JOIN school_years b ON a.id_escola = b.id_escola AND a.ano = b.ano + 1
),
centred AS (SELECT *, score_change - median(score_change) OVER (PARTITION BY ano) AS excess
    FROM changes)
SELECT * EXCLUDE (excess), excess / nullif(median(abs(excess)) OVER (PARTITION BY ano), 0)
    AS deviation
FROM centred
QUALIFY abs(deviation) > 5
