"""Query wrappers that run the streaming jobs over a directory of Parquet source tables.

Each query streams a source table into a new lake, waits for all available data to be processed,
and returns the output table. For a long-running job, use `python -m cartilha stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import STATE_TARGETS
from cartilha.plans.full_run import run_events_by_id
from cartilha.plans.silver import SILVER_EVENTS
from cartilha.schema import EVENT_FIELDS, EVENT_SCHEMA, schema_of
from cartilha.sources.events import EVENTS, read_landed_events
from cartilha.sources.lake import (
    INGESTION_DATE,
    QUARANTINE,
    SILVER,
    Lake,
    read_or_empty,
)
from cartilha.sources.tables import SourceTables, stream_table
from cartilha.streaming import alerts, landing, refining, summaries


def stream_land_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every delivery as landed in Bronze, with its arrival date."""
    lake = Lake.fresh(spark)
    landing.land_events(_read_delivery_stream(spark, sf_dir), lake).awaitTermination()
    return read_landed_events(lake)


def stream_land_events_keyed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest delivery for each event ID and arrival date."""
    lake = Lake.fresh(spark)
    landing.land_events_by_id(
        _read_delivery_stream(spark, sf_dir), lake
    ).awaitTermination()
    return landing.keyed_events(lake).read().select(INGESTION_DATE, *EVENT_FIELDS)


def keyed_events_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert deliveries by event ID and clean them into Silver, applying same-day corrections."""
    lake = Lake.fresh(spark)
    run_events_by_id(lake, _read_delivery_stream(spark, sf_dir))
    return read_or_empty(spark, lake.path(SILVER, SILVER_EVENTS), EVENT_SCHEMA)


def stream_clean_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land deliveries as JSON, then stream the cleaned, deduplicated events into Silver."""
    lake = Lake.fresh(spark)
    landing.land_events(_read_delivery_stream(spark, sf_dir), lake).awaitTermination()
    if cleaning_query := refining.clean_landed_events(lake):
        cleaning_query.awaitTermination()
    return read_or_empty(spark, lake.path(SILVER, SILVER_EVENTS), EVENT_SCHEMA)


def stream_dedup_bounded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cleaned events, deduplicated within a 48-hour window."""
    lake = Lake.fresh(spark)
    refining.deduplicate_within_horizon(
        _read_delivery_stream(spark, sf_dir), lake
    ).awaitTermination()
    return read_or_empty(
        spark, lake.path(SILVER, refining.DEDUPLICATED_EVENTS), EVENT_SCHEMA
    )


def stream_validate_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether each delivery was accepted and, if not, the first invalid field."""
    states = Assessment.open(spark, sf_dir).states()
    lake = Lake.fresh(spark)
    refining.validate_deliveries(
        _read_delivery_stream(spark, sf_dir), states, lake
    ).awaitTermination()
    schema = schema_of("entrega_id", "failed_field")
    accepted = read_or_empty(
        spark, lake.path(SILVER, refining.ACCEPTED_DELIVERIES), schema
    )
    rejected = read_or_empty(
        spark, lake.path(QUARANTINE, refining.REJECTED_DELIVERIES), schema
    )
    is_accepted = F.isnull("failed_field").alias("accepted")
    return accepted.unionByName(rejected).select(
        "entrega_id", is_accepted, "failed_field"
    )


def stream_events_vs_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivery enriched with its state's name, official target and gap to target."""
    assessment = Assessment.open(spark, sf_dir)
    lake = Lake.fresh(spark)
    lookups = assessment.states(), assessment.normalized(STATE_TARGETS)
    refining.enrich_deliveries(
        _read_delivery_stream(spark, sf_dir), *lookups, lake
    ).awaitTermination()
    path = lake.path(SILVER, refining.ENRICHED_DELIVERIES)
    return read_or_empty(spark, path, refining.ENRICHED_SCHEMA)


def stream_current_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest rate and agreed target for each state and year."""
    return _run_summary_to_completion(
        spark, summaries.current_state(_read_delivery_stream(spark, sf_dir))
    )


def stream_daily_state_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily counts, mean rates and mean targets per state and event type, by event time."""
    return _run_summary_to_completion(
        spark, summaries.daily_state_summary(_read_delivery_stream(spark, sf_dir))
    )


def stream_rolling_state_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the seven-day moving average of each state's measured rate."""
    return _run_summary_to_completion(
        spark, summaries.rolling_state_rate(_read_delivery_stream(spark, sf_dir))
    )


def stream_arrival_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly stream metrics: volume, late events, unparseable timestamps and max delay."""
    return _run_summary_to_completion(
        spark, summaries.arrival_monitor(_read_delivery_stream(spark, sf_dir))
    )


def stream_rate_by_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the municipal indicator incrementally from a stream of raw student records."""
    students = stream_table(spark, sf_dir, "alunos")
    sources = SourceTables.at(spark, sf_dir)
    return _run_summary_to_completion(
        spark, summaries.build_municipal_indicator_summary(students, sources)
    )


def stream_below_target_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each time a state reaches three consecutive below-target measurements."""
    lake = Lake.fresh(spark)
    alerts.alert_below_target(
        _read_delivery_stream(spark, sf_dir), lake
    ).awaitTermination()
    return alerts.read_alerts(lake)


def stream_silence_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gaps of more than three hours between a state's deliveries."""
    lake = Lake.fresh(spark)
    alerts.detect_silences(
        _read_delivery_stream(spark, sf_dir), lake
    ).awaitTermination()
    return alerts.read_silences(lake)


def _read_delivery_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, EVENTS)


def _run_summary_to_completion(
    spark: SparkSession, summary: summaries.StreamingSummary
) -> DataFrame:
    lake = Lake.fresh(spark)
    summary.start(lake).awaitTermination()
    return summary.read(lake)
