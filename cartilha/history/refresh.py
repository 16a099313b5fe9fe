"""Incrementally refresh the Gold indicator from new snapshots and maintain its change log.

The indicator is materialized for every snapshot date. Student rows are therefore aggregated only
once, when their snapshot arrives, and the change log is derived from the much smaller aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.history.runs import Snapshots
from cartilha.operators.cleaning import clean
from cartilha.plans.extracts import STUDENTS
from cartilha.plans.gold import (
    MUNICIPAL_INDICATOR,
    MUNICIPAL_RATE,
    literacy_counts,
    municipal_indicator,
)
from cartilha.schema import MUNICIPALITY_YEAR
from cartilha.sources import storage
from cartilha.sources.lake import (
    GOLD,
    INGESTION_DATE,
    Lake,
    day_folders,
    read_or_empty,
    replace_days,
)
from cartilha.sources.snapshots import snapshot_versions

DAILY_INDICATORS_TABLE = "indicador_por_dia"
CHANGE_LOG_TABLE = "indicador_alteracoes"

_KEYS = [INGESTION_DATE, *MUNICIPALITY_YEAR]
_CHANGE_LOG_SCHEMA = (
    f"{INGESTION_DATE} string, id_municipio string, ano long, change_type string, "
    f"{MUNICIPAL_RATE} double, total_alunos long, previous_rate double, previous_total long"
)


def refresh_from_bronze(lake: Lake) -> list[str]:
    """Refresh the indicator from new or replaced student snapshots and return their dates.

    Snapshot versions are checkpointed after processing, so interrupted work is redone on rerun.
    """
    checkpoint_path = f"{lake.path(GOLD, CHANGE_LOG_TABLE)}/_snapshots"
    processed = (storage.read_text(lake.spark, checkpoint_path) or "").splitlines()
    available = {
        day: f"{day} {version}"
        for day, version in snapshot_versions(lake, STUDENTS).items()
    }
    pending_days = [day for day, entry in available.items() if entry not in processed]
    if pending_days:
        refresh_indicator(lake, Snapshots.from_lake(lake, STUDENTS, pending_days))
        storage.write_text(lake.spark, checkpoint_path, "\n".join(available.values()))
    return pending_days


def refresh_indicator(lake: Lake, snapshots: Snapshots) -> None:
    """Update the Gold indicator and its change log from snapshots of extracted students.

    Dates can be processed in any order, and the indicator reflects the latest date processed so
    far. Writes overwrite entire date partitions, so reprocessing a date is idempotent.
    """
    if not snapshots.days:
        return
    daily_path = lake.path(GOLD, DAILY_INDICATORS_TABLE)
    updates_df = municipal_indicator(literacy_counts(clean(snapshots.rows), _KEYS))
    replace_days(updates_df, daily_path, snapshots.days)

    days = list(day_folders(lake.spark, daily_path))
    daily_df = read_or_empty(lake.spark, daily_path, updates_df.schema)
    latest_df = daily_df.filter(F.col(INGESTION_DATE) == days[-1]).drop(INGESTION_DATE)
    lake.replace(GOLD, MUNICIPAL_INDICATOR, latest_df)

    # A date's change log must also be recomputed when the preceding snapshot changes.
    previous_days = {
        day: previous
        for previous, day in zip([None, *days], days)
        if day in snapshots.days or previous in snapshots.days
    }
    replace_days(
        _diff_daily_indicators(daily_df, previous_days),
        lake.path(GOLD, CHANGE_LOG_TABLE),
        previous_days,
    )


def read_change_log(lake: Lake) -> DataFrame:
    """Read the indicator's 'insert', 'update' and 'delete' records, with old and new values."""
    return read_or_empty(
        lake.spark,
        lake.path(GOLD, CHANGE_LOG_TABLE),
        StructType.fromDDL(_CHANGE_LOG_SCHEMA),
    )


def _diff_daily_indicators(
    daily_df: DataFrame, previous_days: dict[str, str | None]
) -> DataFrame:
    day = F.col(INGESTION_DATE)
    days = list(previous_days)
    baseline_days = list(previous_days.values())
    next_day = F.get(
        F.lit(days), F.array_position(F.lit(baseline_days), day).cast("int") - 1
    )
    previous_df = daily_df.filter(day.isin(baseline_days)).select(
        next_day.alias(INGESTION_DATE),
        *MUNICIPALITY_YEAR,
        F.col(MUNICIPAL_RATE).alias("previous_rate"),
        F.col("total_alunos").alias("previous_total"),
    )
    combined_df = daily_df.filter(day.isin(days)).unionByName(
        previous_df, allowMissingColumns=True
    )

    value_columns = [MUNICIPAL_RATE, "total_alunos", "previous_rate", "previous_total"]
    rate, total, previous_rate, previous_total = map(F.col, value_columns)
    change_type = (
        F.when(previous_total.isNull(), "insert")
        .when(total.isNull(), "delete")
        .when((rate != previous_rate) | (total != previous_total), "update")
    )
    return (
        combined_df.groupBy(*_KEYS)
        .agg(*[F.max(name).alias(name) for name in value_columns])
        .select(*_KEYS, change_type.alias("change_type"), *value_columns)
        .dropna(subset="change_type")
    )
