SELECT
    id_municipio, ano, rede AS network_code, taxa_alfabetizacao AS published_rate,
    media_portugues AS mean_score
FROM municipio
