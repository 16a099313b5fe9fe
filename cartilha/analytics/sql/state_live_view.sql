-- uses: stream_current_state
SELECT
    sigla_uf, ano, coalesce(stream_rate, batch_rate) AS rate,
    CASE WHEN stream_rate NOTNULL THEN 'stream' WHEN batch_rate NOTNULL THEN 'batch' END
        AS rate_origin,
    coalesce(stream_target, batch_target) AS target,
    CASE WHEN stream_target NOTNULL THEN 'stream' WHEN batch_target NOTNULL THEN 'batch' END
        AS target_origin,
    round(rate - target, 2) AS gap
FROM (
    SELECT
        state_key(sigla_uf) AS sigla_uf, ano, max(nan_to_null(taxa_alfabetizacao)) AS batch_rate,
        max(target_of(ano)) AS batch_target
    FROM meta_alfabetizacao_uf
    WHERE sigla_uf IS NOT NULL AND ano IS NOT NULL
    GROUP BY 1, 2
)
FULL JOIN (
    SELECT uf_sigla AS sigla_uf, ano, taxa_alfabetizacao AS stream_rate,
        meta_pactuada AS stream_target
    FROM stream_current_state
) USING (sigla_uf, ano)
