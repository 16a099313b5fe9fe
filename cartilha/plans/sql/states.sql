SELECT state_key(sigla) AS sigla_uf, min(nome) AS nome, min(regiao) AS regiao
FROM diretorio_uf
WHERE sigla IS NOT NULL
GROUP BY 1
