SELECT municipality_key(id_municipio) AS id_municipio, min(state_key(sigla_uf)) AS sigla_uf
FROM diretorio_municipio
WHERE id_municipio IS NOT NULL
GROUP BY 1
