"""Data lake of Parquet tables, organised by layer under one root on any Spark-supported storage."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.sources import storage
from cartilha.sources.scratch import new_scratch_path, materialize

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
REPAIRED = "repaired"
REPORTS = "reports"

# Partition column for snapshots and ingested events.
INGESTION_DATE = "ingestion_date"

# Spark's commit marker. The lake also stores the table's file count and schema in it.
_SUCCESS_MARKER = "_SUCCESS"
# Staging directory next to a table being replaced, and the pointer file naming the active copy.
_STAGING, _POINTER = "_staging", "current"


class MissingTableError(FileNotFoundError):
    """Raised when a table or snapshot does not exist or its last write is incomplete."""


@dataclass(frozen=True)
class Lake:
    """Reads and writes tables stored at `<root>/<layer>/<name>`."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory, for jobs with no lake root."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, layer: str, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether an unpartitioned table exists and is fully committed."""
        return find_committed_folder(self.spark, self.path(layer, name)) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """Read an unpartitioned table. Raises MissingTableError if it is missing or incomplete."""
        return read_committed(self.spark, self.path(layer, name))

    def replace(self, layer: str, name: str, df: DataFrame) -> int:
        """Replace an unpartitioned table and return the number of rows written."""
        return replace_table(df, self.path(layer, name))["rows"]

    def save_report(self, name: str, report: Mapping[str, Any]) -> None:
        """Write a job summary to `reports/<name>.json`."""
        report_json = json.dumps(report, indent=2, ensure_ascii=False)
        storage.write_text(self.spark, self.path(REPORTS, f"{name}.json"), report_json)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def find_committed_folder(spark: SparkSession, path: str) -> str | None:
    """Return the directory holding the committed data for the table at `path`, or None.

    This is normally `path`, but can be a staged copy if a replacement is running or was interrupted.
    """
    if staged_path := _staged_copy(spark, path):
        return staged_path
    file_count = storage.count_matches(spark, f"{path}/*.parquet")
    if not file_count or storage.has_match(spark, f"{path}/{{_temporary,__magic*}}"):
        return None
    marker = storage.read_text(spark, f"{path}/{_SUCCESS_MARKER}")
    if marker is not None:
        expected_count, _, _ = marker.partition(" ")
        return (
            None
            if expected_count.isdigit() and int(expected_count) != file_count
            else path
        )
    # Streaming sinks commit through their metadata log, and other tools don't write part files.
    is_stream_output = storage.exists(spark, f"{path}/_spark_metadata")
    return (
        path
        if is_stream_output or not storage.has_match(spark, f"{path}/part-*-*")
        else None
    )


def read_committed(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the committed tables at `paths`.

    Raises MissingTableError if any is missing, partially written or partially deleted.
    """
    committed_dirs = {path: find_committed_folder(spark, path) for path in paths}
    for path, committed_dir in committed_dirs.items():
        if committed_dir is None:
            raise MissingTableError(
                f"{path} is missing or unfinished; run the job that writes it."
            )
    # Use the schema in the commit marker to avoid a schema inference job.
    marker = (
        storage.read_text(spark, f"{committed_dirs[paths[-1]]}/{_SUCCESS_MARKER}") or ""
    )
    file_count, _, schema_json = marker.partition(" ")
    reader = spark.read
    if file_count.isdigit() and schema_json.endswith("\n"):
        reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
    return reader.parquet(*committed_dirs.values())


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in `schema`, or return an empty DataFrame if the table doesn't exist yet."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).format(file_format).load(path).select(*schema.names)
    )


def replace_table(df: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Replace the Parquet table at `path`; return the written row count (`rows`) and `metrics`.

    An existing table is not modified until the new data is fully staged. Readers are redirected
    to the staged copy during the overwrite, so a failure at any point leaves either the old or
    the new version readable. Metrics are observed during the write to avoid a second scan.
    """
    spark = df.sparkSession
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **metrics}.items()
    ]
    observed = df.observe(observation, *aggregates)
    if find_committed_folder(spark, path) is None:
        _overwrite(observed, path)
        return observation.get

    staging_dir = storage.ManagedFolder(spark, _staging_folder(path))
    try:
        staged = materialize(observed, staging_dir.path)
    except BaseException:
        staging_dir.remove()
        raise
    storage.write_text(spark, f"{_staging_folder(path)}/{_POINTER}", staging_dir.name)
    _overwrite(staged, path)
    staging_dir.remove()
    return observation.get


def replace_partitions(
    df: DataFrame, path: str, partition_column: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite."""
    (
        df.write.format(file_format)
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
        .partitionBy(partition_column)
        .save(path, mode="overwrite")
    )


def day_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each ingestion date in a table to its partition directory, oldest first."""
    prefix = f"{INGESTION_DATE}="
    staged_names = storage.matching_names(spark, f"{path}/{_STAGING}/{prefix}*")
    names = set(storage.matching_names(spark, f"{path}/{prefix}*"))
    names |= {
        name
        for name in set(staged_names) - names
        if _staged_copy(spark, f"{path}/{name}")
    }
    return {
        unquote(name.removeprefix(prefix)): f"{path}/{name}" for name in sorted(names)
    }


def replace_days(df: DataFrame, path: str, dates: Iterable[str] = ()) -> None:
    """Overwrite the date partitions in `df` and write empty partitions for any other `dates`.

    Rows are rebalanced by ingestion date to avoid small files. Large partitions are still split
    across multiple tasks as needed.
    """
    observation = Observation()
    rebalanced = df.hint("rebalance", INGESTION_DATE)
    observed = rebalanced.observe(
        observation, F.collect_set(INGESTION_DATE).alias("days")
    )
    replace_partitions(observed, path, INGESTION_DATE)

    partition_dirs = day_folders(df.sparkSession, path)
    partition_data = df.drop(INGESTION_DATE)
    for date in partition_dirs.keys() & observation.get["days"]:
        _commit_table(partition_data, partition_dirs[date])
    for date in set(dates) - set(observation.get["days"]):
        partition_dir = partition_dirs.get(date, f"{path}/{INGESTION_DATE}={date}")
        _overwrite(partition_data.limit(0), partition_dir)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
    _commit_table(df, path)


def _commit_table(df: DataFrame, path: str) -> None:
    """Write the commit marker and clear any staging pointer so that readers use `path`."""
    spark = df.sparkSession
    file_count = storage.count_matches(spark, f"{path}/*.parquet")
    storage.write_text(
        spark, f"{path}/{_SUCCESS_MARKER}", f"{file_count} {df.schema.json()}\n"
    )
    if _staged_copy(spark, path):
        storage.write_text(spark, f"{_staging_folder(path)}/{_POINTER}", "")


def _staging_folder(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{_STAGING}/{name}"


def _staged_copy(spark: SparkSession, path: str) -> str | None:
    name = storage.read_text(spark, f"{_staging_folder(path)}/{_POINTER}")
    return f"{_staging_folder(path)}/{name}" if name else None
