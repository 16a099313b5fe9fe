-- uses: deliveries
SELECT DISTINCT * EXCLUDE (entrega_id, arrived) FROM deliveries
