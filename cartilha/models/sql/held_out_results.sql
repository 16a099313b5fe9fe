-- uses: target_gap
SELECT a.id_municipio, b.rate AS previous_rate, a.rate AS actual_rate, a.target, NOT a.met AS missed
FROM target_gap a JOIN target_gap b ON a.id_municipio = b.id_municipio
WHERE a.ano = 2026 AND b.ano = 2025
