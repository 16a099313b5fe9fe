-- uses: stream_land_events_keyed
SELECT DISTINCT
    event_id, event_type, event_timestamp, state_key(uf_sigla) AS uf_sigla, ano,
    nan_to_null(taxa_alfabetizacao) AS taxa_alfabetizacao,
    nan_to_null(meta_pactuada) AS meta_pactuada
FROM stream_land_events_keyed
