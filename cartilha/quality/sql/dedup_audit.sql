-- uses: bronze_volumes, silver_volumes
SELECT entity, b.row_count AS rows_before, s.row_count AS rows_after,
    rows_before - rows_after AS removed
FROM bronze_volumes b JOIN silver_volumes s USING (entity)
WHERE removed > 0
