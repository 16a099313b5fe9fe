-- uses: normalized_municipality_targets
SELECT DISTINCT * FROM normalized_municipality_targets
