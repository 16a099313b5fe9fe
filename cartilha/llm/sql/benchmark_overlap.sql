WITH texts AS (
    SELECT 'item' AS kind, row_number() OVER () AS n, item_id AS id, text FROM benchmark
    UNION ALL SELECT 'document', row_number() OVER (), doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT kind, n, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), positions AS (
    SELECT kind, n, id, len(words) AS n_words, unnest(range(len(words))) AS start,
        unnest(words) AS word
    FROM split
), phrases AS MATERIALIZED (
    SELECT kind, n, id, size, start, array_to_string(ahead[1 : size], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY kind, n ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM positions
    ), (SELECT DISTINCT least(n_words, 10) AS size FROM positions WHERE kind = 'item')
    WHERE len(ahead) >= size AND (kind = 'document' OR size = least(n_words, 10))
), hits AS (
    SELECT d.n, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM phrases d JOIN phrases i USING (phrase)
    WHERE d.kind = 'document' AND i.kind = 'item'
), summary AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    summary.n IS NOT NULL AS contaminated
FROM split LEFT JOIN summary ON summary.n = split.n
WHERE kind = 'document'
