"""Ingestion of raw deliveries into Bronze as JSON, partitioned by UTC arrival date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.functions.times import utc_day
from cartilha.schema import EVENT_FIELDS
from cartilha.sources.events import keyed_events, landing_folder
from cartilha.sources.lake import INGESTION_DATE, Lake
from cartilha.streaming.sinks import append_to, upsert_into


def land_events(
    deliveries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append every delivery to the landing directory, without validation or deduplication.

    A stream without `recebido_em` is partitioned by processing date.
    """
    records = deliveries.select(*EVENT_FIELDS, _day(_arrival(deliveries)))
    return append_to(records, landing_folder(lake), interval, "json", [INGESTION_DATE])


def land_events_by_id(
    deliveries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest delivery for each arrival date and event ID, regardless of read order.

    Without `recebido_em`, the batch's processing time is used as the arrival time. Ties are broken
    by the highest `entrega_id`, or by an event hash if that column is absent, so replays are
    deterministic.
    """
    arrival_time = _arrival(deliveries)
    has_delivery_id = "entrega_id" in deliveries.columns
    records = deliveries.select(
        _day(arrival_time),
        *EVENT_FIELDS,
        (
            "entrega_id"
            if has_delivery_id
            else F.xxhash64(*EVENT_FIELDS).alias("entrega_id")
        ),
        F.unix_micros(arrival_time).alias("arrival_micros"),
    )
    return upsert_into(records, keyed_events(lake), interval)


def _arrival(deliveries: DataFrame) -> Column:
    return (
        F.col("recebido_em")
        if "recebido_em" in deliveries.columns
        else F.current_timestamp()
    )


def _day(arrival_time: Column) -> Column:
    return utc_day(arrival_time).alias(INGESTION_DATE)
