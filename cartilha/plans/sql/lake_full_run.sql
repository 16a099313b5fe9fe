-- uses: bronze_volumes, silver_volumes, rate_by_municipality, targets_vs_results, rate_by_year
SELECT 'bronze' AS layer, entity AS dataset, row_count FROM bronze_volumes
UNION ALL
SELECT
    'silver',
    CASE entity
        WHEN 'dados_alunos' THEN 'alfabetizacao_integrado'
        WHEN 'streaming_eventos' THEN 'streaming_eventos_silver'
        ELSE entity
    END,
    row_count
FROM silver_volumes
UNION ALL SELECT 'gold', 'indicador_por_municipio', count(*) FROM rate_by_municipality
UNION ALL SELECT 'gold', 'metas_vs_resultados', count(*) FROM targets_vs_results
UNION ALL SELECT 'gold', 'evolucao_temporal', count(*) FROM rate_by_year
