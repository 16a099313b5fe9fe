"""Data quality audits for event deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.quality.profiles import differing_columns
from cartilha.schema import EVENT_FIELDS


def payload_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find event IDs with conflicting payloads in normalised deliveries.

    Cleaning only removes exact duplicates, so each of an ID's `versions` counts as a separate
    event downstream. Deliveries with a null or empty ID are excluded.
    """
    versions = (
        deliveries.filter(F.col("event_id") != "")
        .groupBy(*EVENT_FIELDS)
        .agg(F.count("*").alias("deliveries"), F.min("recebido_em").alias("arrived"))
    )
    return (
        versions.groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("versions"),
            F.min("arrived").alias("first_version_at"),
            F.max("arrived").alias("last_version_at"),
            differing_columns([name for name in EVENT_FIELDS if name != "event_id"]),
        )
        .filter(F.col("versions") > 1)
    )
