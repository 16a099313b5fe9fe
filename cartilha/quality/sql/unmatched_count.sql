-- uses: orphan_rows
SELECT count(*) AS unmatched_rows FROM orphan_rows
