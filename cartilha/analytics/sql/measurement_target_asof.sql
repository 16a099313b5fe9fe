-- uses: distinct_events
SELECT
    event_id, m.uf_sigla, m.ano, event_time, taxa_alfabetizacao, target, target_time,
    taxa_alfabetizacao >= target AS met
FROM (
    FROM distinct_events
    WHERE event_type = 'nova_medicao_desempenho'
        AND event_time IS NOT NULL AND uf_sigla IS NOT NULL AND ano IS NOT NULL
) m
ASOF LEFT JOIN (
    SELECT uf_sigla, ano, event_time AS target_time, max(meta_pactuada) AS target
    FROM distinct_events
    WHERE event_type = 'atualizacao_meta_municipio'
        AND event_time IS NOT NULL AND meta_pactuada IS NOT NULL
    GROUP BY ALL
) t ON m.uf_sigla = t.uf_sigla AND m.ano = t.ano AND event_time >= target_time
