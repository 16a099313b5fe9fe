WITH published AS (
    SELECT 'municipio' AS source_table, municipality_key(id_municipio) AS place, * FROM municipio
    UNION ALL BY NAME
    SELECT 'uf' AS source_table, state_key(sigla_uf) AS place, * FROM uf
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_municipio' AS source_table, municipality_key(id_municipio) AS place,
        *
    FROM meta_alfabetizacao_municipio
    UNION ALL BY NAME
    SELECT 'meta_alfabetizacao_uf' AS source_table, state_key(sigla_uf) AS place, *
    FROM meta_alfabetizacao_uf
),
present AS (
    SELECT
        source_table, place, ano, nan_to_null(taxa_alfabetizacao) AS rate,
        list_filter(all_shares, lambda x: NOT isnan(x)) AS shares,
        list_filter(all_targets, lambda x: NOT isnan(x)) AS targets
    FROM (
        SELECT *, [*COLUMNS('^proporcao_')] AS all_shares, [*COLUMNS('^meta_')] AS all_targets
        FROM published
    )
),
tested AS (
    SELECT
        source_table, place, ano,
        rate NOT BETWEEN 0 AND 100 AS rate_range,
        len(shares) = 9 AND round(list_sum(shares), 2) NOT BETWEEN 99.5 AND 100.5 AS level_sum,
        list_min(targets) < 0 OR list_max(targets) > 100 AS target_range,
        targets <> list_sort(targets) AS target_order
    FROM present
)
SELECT source_table, place, ano, rule_name, count(*) AS row_count
FROM tested UNPIVOT (broken FOR rule_name IN (rate_range, level_sum, target_range, target_order))
WHERE broken
GROUP BY ALL
