"""Alerts that depend on the arrival order of deliveries.

Micro-batches must follow arrival order; rows within a batch may be unordered. An out-of-order
batch fails the stream before any of its output is written. Each batch is processed across all
executors and passes one row per state (UF) to the next batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.analytics.updates import EVENT_STATE_YEAR
from cartilha.functions.keys import state_key
from cartilha.functions.times import HOUR, period_start, seconds_between
from cartilha.operators.cleaning import normalize
from cartilha.operators.ordered import top_n_per_group, running_sum
from cartilha.schema import EVENT_FIELDS, MEASUREMENT, schema_of
from cartilha.sources.lake import GOLD, Lake, read_or_empty
from cartilha.sources.scratch import materialize
from cartilha.streaming.sinks import BatchStateTable, append_batch, start_foreach_batch

BELOW_TARGET_ALERTS = "alertas_abaixo_da_meta"
SILENCE_GAPS = "silencios_uf"

_DELIVERY_TYPE = "struct<recebido_em: timestamp, entrega_id: long>"


class OutOfOrderError(ValueError):
    """Raised when a delivery is read after later deliveries have already been processed."""


def alert_below_target(
    deliveries: DataFrame, lake: Lake, interval: str | None = None, in_a_row: int = 3
) -> StreamingQuery:
    """Emit one alert per streak of measurements below their own target, by state and year.

    The alert fires when the streak reaches `in_a_row` events. Each event is counted once, at its
    first delivery, which the state store retains for every event.
    """
    path = lake.path(GOLD, BELOW_TARGET_ALERTS)
    batch_state_schema = f"uf_sigla string, ano long, counted {_DELIVERY_TYPE}, opening array<{_DELIVERY_TYPE}>"
    batch_state = BatchStateTable(lake.spark, path, batch_state_schema)
    is_below_target = F.col("taxa_alfabetizacao") < F.col("meta_pactuada")
    first_deliveries = (
        normalize(deliveries)
        .filter((F.col("event_type") == MEASUREMENT) & is_below_target.isNotNull())
        .dropna(subset=EVENT_STATE_YEAR)
        .withColumn("read_at", F.current_timestamp())
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min(F.struct("recebido_em", "entrega_id", "read_at")).alias("first"),
            F.max("read_at").alias("batch_time"),
        )
        .select(
            *EVENT_STATE_YEAR,
            F.col("first").dropFields("read_at").alias("delivery"),
            is_below_target.alias("is_low"),
            F.expr("first.read_at = batch_time AS is_new"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            last_processed = batch_state.received(batch_id).withColumnRenamed(
                "counted", "delivery"
            )
            _require_order(
                batch_df.filter("is_new"), last_processed, EVENT_STATE_YEAR, "delivery"
            )
        timeline = _timeline(batch_df, batch_state.received(batch_id))
        streaks = _streaks(timeline, in_a_row, f"{path}/_scratch/slices")
        streaks = materialize(streaks, f"{path}/_scratch/streaks")

        first_delivery = F.col("opening")[0]
        alert_delivery = F.get("opening", in_a_row - 1)
        alerts = streaks.filter(alert_delivery.isNotNull() & F.col("has_grown")).select(
            alert_delivery["entrega_id"].alias("entrega_id"),
            *EVENT_STATE_YEAR,
            first_delivery["recebido_em"].alias("started_at"),
            alert_delivery["recebido_em"].alias("alert_at"),
        )
        append_batch(alerts, path, batch_id)
        batch_state.hand_on(
            batch_id, _open_streaks(batch_df, batch_state.received(batch_id), streaks)
        )

    return start_foreach_batch(first_deliveries, path, interval, process_batch)


def read_alerts(lake: Lake) -> DataFrame:
    """Read the alerts written by `alert_below_target`."""
    schema = schema_of("entrega_id", *EVENT_STATE_YEAR)
    schema.add("started_at", "timestamp").add("alert_at", "timestamp")
    return read_or_empty(lake.spark, lake.path(GOLD, BELOW_TARGET_ALERTS), schema)


def detect_silences(
    deliveries: DataFrame,
    lake: Lake,
    interval: str | None = None,
    seconds: int = 3 * HOUR,
) -> StreamingQuery:
    """Record each gap of more than `seconds` in a state's deliveries, once deliveries resume.

    Any delivery counts as activity. Such a gap cannot fit inside a tumbling window of `seconds`,
    so only the first and last arrival of each window need to be sorted.
    """
    path = lake.path(GOLD, SILENCE_GAPS)
    batch_state = BatchStateTable(
        lake.spark, path, "uf_sigla string, recebido_em timestamp"
    )
    arrivals = deliveries.select(
        state_key("uf_sigla").alias("uf_sigla"), "recebido_em"
    ).dropna()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            _require_order(
                batch_df, batch_state.received(batch_id), ["uf_sigla"], "recebido_em"
            )
        periods = (
            batch_state.received(batch_id)
            .unionByName(batch_df)
            .groupBy("uf_sigla", period_start("recebido_em", seconds).alias("period"))
            .agg(
                F.min("recebido_em").alias("first"), F.max("recebido_em").alias("last")
            )
        )
        state_window = Window.partitionBy("uf_sigla")
        all_gaps = periods.select(
            "uf_sigla",
            F.lag("last").over(state_window.orderBy("period")).alias("silent_from"),
            F.col("first").alias("silent_until"),
        ).withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        long_gaps = all_gaps.filter(F.col("silent_seconds") > seconds)
        last_arrivals = periods.groupBy("uf_sigla").agg(
            F.max("last").alias("recebido_em")
        )
        append_batch(long_gaps, path, batch_id)
        batch_state.hand_on(batch_id, last_arrivals)

    return start_foreach_batch(arrivals, path, interval, process_batch)


def read_silences(lake: Lake) -> DataFrame:
    """Read the inactivity gaps written by `detect_silences`."""
    schema = (
        schema_of("uf_sigla")
        .add("silent_from", "timestamp")
        .add("silent_until", "timestamp")
    )
    schema.add("silent_seconds", "double")
    return read_or_empty(lake.spark, lake.path(GOLD, SILENCE_GAPS), schema)


def _require_order(
    new_rows: DataFrame, last_processed: DataFrame, keys: list[str], order_col: str
) -> None:
    """Raise OutOfOrderError if a new row precedes the last processed `order_col` for its key."""
    earliest = new_rows.groupBy(*keys).agg(F.min(order_col).alias("earliest"))
    out_of_order = earliest.join(last_processed, keys).filter(
        F.col("earliest") < F.col(order_col)
    )
    if late_row := out_of_order.selectExpr(
        "uf_sigla", "string(earliest)", f"string({order_col})"
    ).first():
        raise OutOfOrderError(
            f"Deliveries are out of arrival order: {late_row[0]} sent {late_row[1]}, but was judged up to "
            f"{late_row[2]}. Start a new table from files in arrival order, or take all in one batch."
        )


def _timeline(batch_df: DataFrame, previous_state: DataFrame) -> DataFrame:
    """Union the initial events of each open streak with the batch's new events."""
    prior_deliveries = previous_state.select(
        *EVENT_STATE_YEAR, F.explode("opening").alias("delivery")
    )
    prior_events = prior_deliveries.withColumns(
        {"is_low": F.lit(True), "is_new": F.lit(False)}
    )
    return prior_events.unionByName(batch_df.filter("is_new"))


def _streaks(timeline: DataFrame, in_a_row: int, scratch_path: str) -> DataFrame:
    """Return one row per below-target streak, with up to `in_a_row` initial events in `opening`.

    Below-target events belong to the same streak if they share the same running count of
    streak-breaking events (gaps and islands).
    """
    break_flag = (~F.col("is_low")).cast("long")
    below_target = running_sum(
        timeline, EVENT_STATE_YEAR, ["delivery"], break_flag, scratch_path
    ).filter("is_low")
    streak_keys = [*EVENT_STATE_YEAR, "running"]
    return (
        top_n_per_group(below_target, streak_keys, ["delivery"], in_a_row)
        .groupBy(*streak_keys)
        .agg(
            F.sort_array(F.collect_list("delivery")).alias("opening"),
            F.bool_or("is_new").alias("has_grown"),
            F.bool_or(F.col("running") == F.col("total")).alias("is_open"),
        )
    )


def _open_streaks(
    batch_df: DataFrame, previous_state: DataFrame, streaks: DataFrame
) -> DataFrame:
    """Build the rows passed to the next batch, one per state and year.

    `counted` is the last processed delivery; `opening` holds the initial events of any open streak.
    """
    processed = batch_df.select(*EVENT_STATE_YEAR, F.col("delivery").alias("counted"))
    open_streaks = streaks.filter("is_open").select(*EVENT_STATE_YEAR, "opening")
    return (
        processed.unionByName(previous_state.drop("opening"))
        .unionByName(open_streaks, allowMissingColumns=True)
        .groupBy(*EVENT_STATE_YEAR)
        .agg(F.max("counted").alias("counted"), F.max("opening").alias("opening"))
    )
