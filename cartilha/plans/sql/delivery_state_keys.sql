SELECT entrega_id, uf_sigla AS raw_key, state_key(uf_sigla) AS clean_key FROM streaming_eventos
