-- uses: bronze_volumes
SELECT * FROM bronze_volumes
