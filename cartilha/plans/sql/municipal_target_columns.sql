SELECT
    id_municipio, ano,
    meta_alfabetizacao_2024, meta_alfabetizacao_2025, meta_alfabetizacao_2026,
    meta_alfabetizacao_2027, meta_alfabetizacao_2028, meta_alfabetizacao_2029,
    meta_alfabetizacao_2030
FROM meta_alfabetizacao_municipio
