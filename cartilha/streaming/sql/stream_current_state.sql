-- uses: deliveries
WITH usable AS (
    FROM deliveries WHERE event_time IS NOT NULL AND uf_sigla IS NOT NULL AND ano IS NOT NULL
),
rates AS (
    SELECT DISTINCT ON (uf_sigla, ano) uf_sigla, ano, taxa_alfabetizacao, event_time AS rate_time
    FROM usable
    WHERE event_type IN ('atualizacao_indicador_municipio', 'nova_medicao_desempenho')
        AND taxa_alfabetizacao IS NOT NULL
    ORDER BY event_time DESC, taxa_alfabetizacao DESC
),
targets AS (
    SELECT DISTINCT ON (uf_sigla, ano) uf_sigla, ano, meta_pactuada, event_time AS target_time
    FROM usable
    WHERE event_type = 'atualizacao_meta_municipio' AND meta_pactuada IS NOT NULL
    ORDER BY event_time DESC, meta_pactuada DESC
)
SELECT * FROM rates FULL JOIN targets USING (uf_sigla, ano)
