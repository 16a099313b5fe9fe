-- uses: municipal_rates
SELECT *, round(rate - target, 2) AS gap, gap >= 0 AS met
FROM municipal_rates
LEFT JOIN (
    SELECT municipality_key(id_municipio) AS id_municipio, ano, max(target_of(ano)) AS target
    FROM meta_alfabetizacao_municipio
    GROUP BY 1, 2
) USING (id_municipio, ano)
