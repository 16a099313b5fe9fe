-- uses: deliveries, states, state_year_targets
SELECT
    entrega_id, uf_sigla, d.ano, taxa_alfabetizacao, nome AS state_name, target AS official_target,
    round(taxa_alfabetizacao - target, 2) AS gap
FROM deliveries d
LEFT JOIN states s ON s.sigla_uf = d.uf_sigla
LEFT JOIN state_year_targets t ON t.sigla_uf = d.uf_sigla AND t.ano = d.ano
