"""State rates and targets derived from update events, ordered by event time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import target_for_row_year
from cartilha.functions.numbers import point_difference
from cartilha.functions.times import parse_event_time
from cartilha.operators.ordered import running_max
from cartilha.schema import INDICATOR_UPDATE, MEASUREMENT, STATE_YEAR, TARGET_UPDATE

# The state column is `uf_sigla` in events and `sigla_uf` in the yearly tables.
EVENT_STATE_YEAR = ["uf_sigla", "ano"]


def filter_valid_event_times(events: DataFrame) -> DataFrame:
    """Parse the timestamp into `event_time` and drop events where it is missing or invalid."""
    parsed = events.withColumn("event_time", parse_event_time())
    return parsed.dropna(subset="event_time")


def get_latest_updates(events: DataFrame) -> DataFrame:
    """Return the latest rate and target per state and year from normalised batch or stream events.

    Ties on event time resolve to the greater value. The max aggregation is order-independent and
    idempotent, so a late or redelivered event can't overwrite a newer one.
    """
    event_type = F.col("event_type")
    is_rate = event_type.isin(INDICATOR_UPDATE, MEASUREMENT) & F.isnotnull(
        "taxa_alfabetizacao"
    )
    is_target = (event_type == TARGET_UPDATE) & F.isnotnull("meta_pactuada")
    latest_rate = F.max(F.when(is_rate, F.struct("event_time", "taxa_alfabetizacao")))
    latest_target = F.max(F.when(is_target, F.struct("event_time", "meta_pactuada")))
    return (
        filter_valid_event_times(
            events.dropna(subset=EVENT_STATE_YEAR).filter(is_rate | is_target)
        )
        .groupBy(*EVENT_STATE_YEAR)
        .agg(
            latest_rate["taxa_alfabetizacao"].alias("taxa_alfabetizacao"),
            latest_rate["event_time"].alias("rate_time"),
            latest_target["meta_pactuada"].alias("meta_pactuada"),
            latest_target["event_time"].alias("target_time"),
        )
    )


def build_live_view(state_targets: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge published rates and targets per state and year with `get_latest_updates` output.

    Updates take precedence over published values. `rate_origin` and `target_origin` record each
    value's source, 'stream' or 'batch'.
    """
    batch = (
        state_targets.dropna(subset=STATE_YEAR)
        .groupBy(*STATE_YEAR)
        .agg(
            F.max("taxa_alfabetizacao").alias("batch_rate"),
            F.max(target_for_row_year(state_targets.columns)).alias("batch_target"),
        )
    )
    stream = updates.select(
        *EVENT_STATE_YEAR, "taxa_alfabetizacao", "meta_pactuada"
    ).toDF(*STATE_YEAR, "stream_rate", "stream_target")
    metric_exprs = []
    for name in ("rate", "target"):
        stream_value = F.col(f"stream_{name}")
        batch_value = F.col(f"batch_{name}")
        origin = F.when(stream_value.isNotNull(), "stream").when(
            batch_value.isNotNull(), "batch"
        )
        metric_exprs += [
            F.coalesce(stream_value, batch_value).alias(name),
            origin.alias(f"{name}_origin"),
        ]
    return (
        batch.join(stream, STATE_YEAR, "full")
        .select(*STATE_YEAR, *metric_exprs)
        .withColumn("gap", point_difference("rate", "target"))
    )


def join_targets_as_of(events: DataFrame) -> DataFrame:
    """As-of join each measurement in cleaned `events` to the target in effect at its event time.

    To avoid a range join, targets and measurements are sorted together per state and year, and the
    latest target is forward-filled. On equal timestamps, targets sort before measurements and the
    greatest target is used.
    """
    is_measurement = F.col("event_type") == MEASUREMENT
    is_target = (F.col("event_type") == TARGET_UPDATE) & F.isnotnull("meta_pactuada")
    filtered_events = events.dropna(subset=EVENT_STATE_YEAR).filter(
        is_measurement | is_target
    )
    timeline = filter_valid_event_times(filtered_events).select(
        "event_id",
        *EVENT_STATE_YEAR,
        "event_time",
        "taxa_alfabetizacao",
        F.when(is_target, F.col("meta_pactuada")).alias("new_target"),
    )
    sort_keys = [
        "event_time",
        F.asc_nulls_last("new_target"),
        "event_id",
        "taxa_alfabetizacao",
    ]
    target_update = F.when(
        F.isnotnull("new_target"), F.struct("event_time", "new_target")
    )
    target = F.col("running.new_target")
    return (
        running_max(timeline, EVENT_STATE_YEAR, sort_keys, target_update)
        .filter(F.isnull("new_target"))
        .select(
            *timeline.drop("new_target").columns,
            target.alias("target"),
            F.col("running.event_time").alias("target_time"),
            (F.col("taxa_alfabetizacao") >= target).alias("met"),
        )
    )
