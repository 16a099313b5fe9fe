"""Build daily snapshots from extraction runs, which are identified by `extraido_em`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.functions.times import utc_day
from cartilha.operators.small import collect_small
from cartilha.sources.lake import INGESTION_DATE, Lake
from cartilha.sources.snapshots import LINEAGE_COLUMNS, read_snapshot, snapshot_days

RUN_COLUMN = "extraido_em"


@dataclass(frozen=True)
class Snapshots:
    """Full table snapshots: `rows` tagged with `ingestion_date`, and the sorted snapshot `days`.

    Dates are tracked separately from the rows because a snapshot may be empty.
    """

    rows: DataFrame
    days: list[str]

    @classmethod
    def from_runs(cls, runs_df: DataFrame) -> "Snapshots":
        """Select the latest run for each UTC date, scanning only the run column to find it."""
        latest_runs_df = (
            runs_df.select(RUN_COLUMN)
            .distinct()
            .groupBy(utc_day(RUN_COLUMN))
            .agg(F.max(F.unix_micros(RUN_COLUMN)))
        )
        micros_by_day = dict(collect_small(latest_runs_df, "extraction days"))
        is_latest = F.col(RUN_COLUMN).isin(
            [F.timestamp_micros(F.lit(ts)) for ts in micros_by_day.values()]
        )
        df = (
            runs_df.filter(is_latest)
            .withColumn(INGESTION_DATE, utc_day(RUN_COLUMN))
            .drop(RUN_COLUMN)
        )
        return cls(df, sorted(micros_by_day))

    @classmethod
    def from_lake(
        cls, lake: Lake, entity: str, days: Sequence[str] = ()
    ) -> "Snapshots":
        """Read an entity's Bronze snapshots for `days`, defaulting to all dates."""
        days = sorted(days or snapshot_days(lake, entity))
        bronze_df = read_snapshot(lake, entity, *days)
        df = bronze_df.withColumnRenamed("_ingestion_date", INGESTION_DATE)
        return cls(df.drop(*LINEAGE_COLUMNS), days)


def compute_daily_volumes(
    runs_df: DataFrame, alert_below_percent: int = 80
) -> DataFrame:
    """Count runs and rows per day, setting `alert` on a sharp drop from the previous snapshot.

    Every run should be a full extract, so a sharp drop indicates an incomplete extraction.
    """
    latest_run_count = F.max_by("count", RUN_COLUMN)
    daily_df = (
        runs_df.groupBy(RUN_COLUMN)
        .count()
        .groupBy(utc_day(RUN_COLUMN).alias(INGESTION_DATE))
        .agg(
            F.count("*").alias("runs"),
            latest_run_count.alias("row_count"),
            (F.sum("count") - latest_run_count).alias("replaced_rows"),
        )
    )
    row_count = F.col("row_count")
    previous_count = F.col("previous_count")
    # An unpartitioned window is safe here because there is only one row per calendar day.
    return daily_df.withColumn(
        "previous_count", F.lag(row_count).over(Window.orderBy(INGESTION_DATE))
    ).withColumns(
        {
            "change_percent": percent(row_count - previous_count, previous_count),
            "alert": F.coalesce(
                100 * row_count < alert_below_percent * previous_count, F.lit(False)
            ),
        }
    )
