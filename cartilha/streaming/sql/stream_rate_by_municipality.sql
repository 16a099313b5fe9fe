-- uses: rate_by_municipality
SELECT * FROM rate_by_municipality
