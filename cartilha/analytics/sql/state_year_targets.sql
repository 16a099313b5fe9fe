SELECT state_key(sigla_uf) AS sigla_uf, ano, max(target_of(ano)) AS target
FROM meta_alfabetizacao_uf
GROUP BY 1, 2
