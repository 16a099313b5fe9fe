"""Dated full copies of an entity in Bronze, at `bronze/<entity>/ingestion_date=<day>`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.times import run_day
from cartilha.sources import storage
from cartilha.sources.lake import (
    BRONZE,
    INGESTION_DATE,
    Lake,
    MissingTableError,
    day_folders,
    find_committed_folder,
    read_committed,
    replace_days,
    replace_table,
)

LINEAGE_COLUMNS = ["_ingestion_date", "_source"]

# The `_source` value for rows ingested by the batch extracts.
BATCH_SOURCE = "basedosdados_batch"


def with_lineage(
    df: DataFrame, ingestion_date: Column, source: str = BATCH_SOURCE
) -> DataFrame:
    """Add the ingestion date and source lineage columns."""
    return df.withColumns(dict(zip(LINEAGE_COLUMNS, [ingestion_date, F.lit(source)])))


def write_snapshot(
    lake: Lake, entity: str, df: DataFrame, day: str | None = None
) -> int:
    """Write `df` as the snapshot for `day` (default: today) and return the row count.

    A rerun overwrites only that day's partition. An empty DataFrame is written too; otherwise the
    previous snapshot would still be treated as the latest.
    """
    day = run_day(day)
    partition_path = f"{lake.path(BRONZE, entity)}/{INGESTION_DATE}={day}"
    return replace_table(with_lineage(df, F.lit(day)), partition_path)["rows"]


def write_snapshots(lake: Lake, entity: str, snapshots: DataFrame) -> None:
    """Write snapshots for multiple days in one pass, partitioned by `ingestion_date`."""
    replace_days(
        with_lineage(snapshots, F.col(INGESTION_DATE)), lake.path(BRONZE, entity)
    )


def snapshot_days(lake: Lake, entity: str) -> list[str]:
    """List an entity's snapshot dates in ascending order, without opening any data files."""
    return list(day_folders(lake.spark, lake.path(BRONZE, entity)))


def snapshot_versions(lake: Lake, entity: str) -> dict[str, str]:
    """Map each snapshot date to a fingerprint that changes when the snapshot is overwritten."""
    spark = lake.spark
    return {
        day: storage.files_fingerprint(
            spark, f"{find_committed_folder(spark, folder) or folder}/*.parquet"
        )
        for day, folder in day_folders(spark, lake.path(BRONZE, entity)).items()
    }


def read_snapshot(lake: Lake, entity: str, *days: str) -> DataFrame:
    """Read the snapshots for `days` (default: the latest), without scanning other partitions."""
    path = lake.path(BRONZE, entity)
    selected_days = days or snapshot_days(lake, entity)[-1:]
    if not selected_days:
        raise MissingTableError(f"{path} holds no snapshot; run Bronze first.")
    return read_committed(
        lake.spark, *[f"{path}/{INGESTION_DATE}={day}" for day in selected_days]
    )
