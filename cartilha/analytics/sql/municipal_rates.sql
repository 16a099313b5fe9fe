-- uses: rate_by_municipality
SELECT id_municipio, ano, taxa_alfabetizacao_calculada AS rate, total_alunos
FROM rate_by_municipality
WHERE id_municipio IS NOT NULL AND ano IS NOT NULL
