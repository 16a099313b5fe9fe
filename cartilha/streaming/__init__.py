"""Structured Streaming jobs over update events and incoming student records.

Each job takes a streaming DataFrame and a lake, and returns a started `StreamingQuery`. With a
trigger `interval` such as "1 minute", it runs until stopped. Without one, it processes the
available data and terminates, so no long-running cluster is needed. Both modes resume from the
job's checkpoint.

`deliveries` holds the seven event fields plus `entrega_id` and the arrival time `recebido_em`.
"""
