-- Every delivery, normalised, with its event time if that is valid.
SELECT
    entrega_id, utc_time(recebido_em) AS arrived, event_id, event_type, event_timestamp,
    state_key(uf_sigla) AS uf_sigla, ano,
    nan_to_null(taxa_alfabetizacao) AS taxa_alfabetizacao,
    nan_to_null(meta_pactuada) AS meta_pactuada,
    try_cast(parts.clock AS TIMESTAMP) - to_minutes(
        coalesce(60 * try_cast(parts.sign || parts.hours AS INT), 0)
        + coalesce(try_cast(parts.sign || parts.minutes AS INT), 0)
    ) AS event_time
FROM (
    SELECT *, regexp_extract(
        event_timestamp,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['clock', 'sign', 'hours', 'minutes']
    ) AS parts
    FROM streaming_eventos
)
