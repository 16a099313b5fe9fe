SELECT DISTINCT geo_level, place, ano, rede, right(name, 4)::BIGINT AS target_year, target
FROM (
    SELECT 'country' AS geo_level, * FROM meta_alfabetizacao_brasil
    UNION ALL BY NAME
    SELECT 'state' AS geo_level, state_key(sigla_uf) AS place, * FROM meta_alfabetizacao_uf
    UNION ALL BY NAME
    SELECT 'municipality' AS geo_level, municipality_key(id_municipio) AS place, *
    FROM meta_alfabetizacao_municipio
) UNPIVOT (target FOR name IN (COLUMNS('^meta_')))
WHERE nan_to_null(target) IS NOT NULL
