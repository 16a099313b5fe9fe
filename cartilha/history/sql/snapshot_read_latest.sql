-- uses: snapshot_write
SELECT * FROM snapshot_write QUALIFY _ingestion_date = max(_ingestion_date) OVER ()
