"""Gold tables maintained by streaming aggregations.

Each aggregation upserts its updated groups. None uses a watermark, because events can arrive
days late and must still be counted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.analytics.updates import (
    EVENT_STATE_YEAR,
    get_latest_updates,
    filter_valid_event_times,
)
from cartilha.functions.keys import fingerprint
from cartilha.functions.times import (
    HOUR,
    parse_event_time,
    period_start,
    seconds_between,
    utc_day,
)
from cartilha.operators.cleaning import distinct_rows, normalize
from cartilha.plans.extracts import STUDENTS, extract
from cartilha.plans.gold import literacy_counts, municipal_indicator
from cartilha.schema import EVENT_FIELDS, MEASUREMENT, MUNICIPALITY_YEAR
from cartilha.sources.lake import GOLD, Lake
from cartilha.sources.tables import SourceTables
from cartilha.sources.upserts import KeyedTable
from cartilha.streaming.sinks import upsert_into

# Tables that grow over time are partitioned by month, so an upsert rewrites only recent rows.
MONTH_COLUMN = "month"


@dataclass(frozen=True)
class StreamingSummary:
    """A streaming aggregation and its target Gold table."""

    name: str
    groups: DataFrame
    keys: list[str]
    partition: str

    def start(self, lake: Lake, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that upserts into the table."""
        return upsert_into(self.groups, self._table(lake), interval)

    def read(self, lake: Lake) -> DataFrame:
        """Read the current table contents, without the month partition column."""
        return self._table(lake).read().drop(MONTH_COLUMN)

    def _table(self, lake: Lake) -> KeyedTable:
        path = lake.path(GOLD, self.name)
        return KeyedTable(
            lake.spark, path, self.groups.schema, self.keys, self.partition
        )


def current_state(deliveries_df: DataFrame) -> StreamingSummary:
    """Track the latest rate and agreed target per state and year."""
    latest_df = get_latest_updates(normalize(deliveries_df))
    return StreamingSummary("situacao_atual_uf", latest_df, EVENT_STATE_YEAR, "ano")


def daily_state_summary(deliveries_df: DataFrame) -> StreamingSummary:
    """Count distinct events and average their rate and target per event day, state and type."""
    keys = ["event_day", "uf_sigla", "event_type"]
    aggregated_df = (
        _deduplicate_events(deliveries_df)
        .withColumn("event_day", utc_day("event_time"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("event_count"),
            F.avg("taxa_alfabetizacao").alias("mean_rate"),
            F.avg("meta_pactuada").alias("mean_target"),
            F.count_if(F.col("taxa_alfabetizacao") < F.col("meta_pactuada")).alias(
                "below_target"
            ),
        )
    )
    return _build_month_partitioned_summary(
        "resumo_diario_uf", aggregated_df, keys, F.col("event_day")
    )


def rolling_state_rate(deliveries_df: DataFrame, days: int = 7) -> StreamingSummary:
    """Aggregate measured rates per state and year in `days`-day windows from each UTC midnight."""
    rate_column = "taxa_alfabetizacao"
    measurements_df = (
        normalize(deliveries_df)
        .filter(F.col("event_type") == MEASUREMENT)
        .dropna(subset=[*EVENT_STATE_YEAR, rate_column])
    )
    keys = ["window_start", *EVENT_STATE_YEAR]
    aggregated_df = (
        _deduplicate_events(measurements_df)
        .withColumn(
            "window_start", F.window("event_time", f"{days} days", "1 day")["start"]
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("measurements"),
            F.avg(rate_column).alias("mean_rate"),
            F.min(rate_column).alias("min_rate"),
            F.max(rate_column).alias("max_rate"),
        )
    )
    return _build_month_partitioned_summary(
        f"taxa_movel_uf_{days}_dias", aggregated_df, keys, utc_day("window_start")
    )


def arrival_monitor(
    deliveries_df: DataFrame, late_after_seconds: int = HOUR
) -> StreamingSummary:
    """Track hourly counts of total, untimed, late and early deliveries, and the maximum delay."""
    delay = F.col("delay")
    event_time = parse_event_time()
    aggregated_df = (
        deliveries_df.select(
            period_start("recebido_em", HOUR).alias("arrival_hour"),
            seconds_between(event_time, "recebido_em").alias("delay"),
        )
        .groupBy("arrival_hour")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(delay.isNull()).alias("untimed"),
            F.count_if(delay > late_after_seconds).alias("late"),
            F.count_if(delay < 0).alias("early"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    return _build_month_partitioned_summary(
        "monitor_de_chegadas", aggregated_df, ["arrival_hour"], utc_day("arrival_hour")
    )


def build_municipal_indicator_summary(
    raw_students_df: DataFrame, sources: SourceTables
) -> StreamingSummary:
    """Build the municipal indicator from a stream of raw student rows, decoded by static lookups.

    Every row's fingerprint is kept in the state store so that duplicates are counted only once.
    """
    students_df = normalize(extract(sources, STUDENTS, raw_students_df))
    hash_columns = dict(zip(["high", "low"], fingerprint(students_df.columns)))
    hashed_df = students_df.withColumns(hash_columns).select(
        *hash_columns, *MUNICIPALITY_YEAR, "id_aluno", "alfabetizado"
    )
    indicator_df = municipal_indicator(
        literacy_counts(distinct_rows(hashed_df, list(hash_columns)))
    )
    return StreamingSummary(
        "indicador_por_municipio_continuo", indicator_df, MUNICIPALITY_YEAR, "ano"
    )


def _deduplicate_events(deliveries_df: DataFrame) -> DataFrame:
    """Normalize and deduplicate events, dropping invalid times first to keep them out of state."""
    return distinct_rows(
        filter_valid_event_times(normalize(deliveries_df.select(*EVENT_FIELDS))),
        EVENT_FIELDS,
    )


def _build_month_partitioned_summary(
    name: str, aggregated_df: DataFrame, keys: list[str], day: Column
) -> StreamingSummary:
    return StreamingSummary(
        name,
        aggregated_df.withColumn(MONTH_COLUMN, F.substring(day, 1, 7)),
        keys,
        MONTH_COLUMN,
    )
