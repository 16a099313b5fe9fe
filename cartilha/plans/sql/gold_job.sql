-- uses: targets_vs_results
SELECT * FROM targets_vs_results
