"""Queries that run the snapshot jobs on the extraction runs in `alunos_cargas`."""

from pyspark.sql import DataFrame, SparkSession

from cartilha.history import merging, refresh, versions
from cartilha.history.runs import Snapshots, compute_daily_volumes
from cartilha.plans.extracts import STUDENTS, extract
from cartilha.schema import STUDENT_COLUMNS, schema_of
from cartilha.sources.lake import BRONZE, SILVER, Lake, read_or_empty
from cartilha.sources.snapshots import LINEAGE_COLUMNS, read_snapshot, write_snapshots
from cartilha.sources.tables import SourceTables

RUNS_TABLE = "alunos_cargas"


def snapshot_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each day's latest run as a snapshot and return all stored rows."""
    lake = _build_snapshot_lake(spark, sf_dir)
    schema = schema_of(*STUDENT_COLUMNS, *LINEAGE_COLUMNS)
    return read_or_empty(spark, lake.path(BRONZE, RUNS_TABLE), schema)


def snapshot_read_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the daily snapshots and return only the latest one."""
    return read_snapshot(_build_snapshot_lake(spark, sf_dir), RUNS_TABLE)


def snapshot_volume_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts per ingestion date, flagging sharp drops in snapshot size."""
    return compute_daily_volumes(_read_runs(spark, sf_dir))


def snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the students added, removed or changed between consecutive snapshots."""
    return versions.diff_student_snapshots(
        Snapshots.from_runs(_read_runs(spark, sf_dir))
    )


def student_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of student row versions and their validity periods."""
    lake = Lake.fresh(spark)
    versions.write_history(lake, Snapshots.from_runs(_read_runs(spark, sf_dir)))
    return lake.read(SILVER, versions.STUDENT_HISTORY_TABLE)


def student_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all runs into the current students table and return its contents."""
    lake = Lake.fresh(spark)
    merging.merge_runs(lake, _read_runs(spark, sf_dir))
    return merging.get_current_students_table(lake).read()


def gold_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the Gold indicator from all snapshots and return the stored change log."""
    sources = SourceTables.at(spark, sf_dir)
    lake = Lake.fresh(spark)
    raw = Snapshots.from_runs(sources[RUNS_TABLE])
    refresh.refresh_indicator(
        lake, Snapshots(extract(sources, STUDENTS, raw.rows), raw.days)
    )
    return refresh.read_change_log(lake)


def _read_runs(spark: SparkSession, folder: str) -> DataFrame:
    return SourceTables.at(spark, folder)[RUNS_TABLE]


def _build_snapshot_lake(spark: SparkSession, folder: str) -> Lake:
    lake = Lake.fresh(spark)
    write_snapshots(
        lake, RUNS_TABLE, Snapshots.from_runs(_read_runs(spark, folder)).rows
    )
    return lake
