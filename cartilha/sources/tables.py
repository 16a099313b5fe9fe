"""Readers for raw source tables in Parquet files, a catalog or a JDBC database."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from cartilha.schema import SOURCE_SCHEMAS
from cartilha.sources import storage

CATALOG_PREFIX = "catalog:"
JDBC_PREFIX = "jdbc:"


class MissingColumnError(ValueError):
    """Raised when a source table is missing a column from its declared schema."""


@dataclass(frozen=True)
class SourceTables:
    """Provides access to source tables by name, e.g. `sources["alunos"]`."""

    spark: SparkSession
    load: Callable[[str], DataFrame]

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SourceTables":
        """Read tables from `location`: `catalog:<database>`, a JDBC URL or a Parquet directory."""
        if location.startswith(JDBC_PREFIX):
            return cls.from_jdbc(spark, location)
        if location.startswith(CATALOG_PREFIX):
            return cls.from_catalog(spark, location.removeprefix(CATALOG_PREFIX))
        return cls.from_parquet(spark, location)

    @classmethod
    def from_parquet(cls, spark: SparkSession, base_path: str) -> "SourceTables":
        """Read tables from `<base_path>/<name>.parquet`, each a single file or a directory.

        Tables are read with their declared schemas. A missing column raises MissingColumnError,
        since Spark would otherwise fill it with nulls.
        """
        validated_tables = set()

        def load_table(name: str) -> DataFrame:
            path = f"{base_path}/{name}.parquet"
            if name not in validated_tables:
                actual_columns = storage.parquet_columns(spark, path)
                _require_columns(
                    name, actual_columns or spark.read.parquet(path).columns
                )
                validated_tables.add(name)
            return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)

        return cls(spark, load_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "SourceTables":
        """Read tables or views from a database in any catalog available to the session."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        predicates_by_table: Mapping[str, list[str]] | None = None,
    ) -> "SourceTables":
        """Read tables from an external database over JDBC.

        `predicates_by_table` lists one SQL predicate per partition, so that large tables are read
        in parallel. Each row must match exactly one of its table's predicates.
        """

        def load_table(name: str) -> DataFrame:
            predicates = (predicates_by_table or {}).get(name)
            return spark.read.jdbc(
                url, name, predicates=predicates, properties=dict(options or {})
            )

        return cls(spark, load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self.load(name)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, binding each `{name}` placeholder to that source table."""
        table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
        return self.spark.sql(query, **{name: self[name] for name in table_names})


def stream_table(
    spark: SparkSession,
    base_path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read `<base_path>/<name>.parquet` as a stream of existing and newly added files.

    Columns are validated as in a batch read, but only against the files present at startup.
    """
    if actual_columns := storage.parquet_columns(spark, f"{base_path}/{name}.parquet"):
        _require_columns(name, actual_columns)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{base_path}/{{{name}.parquet}}")


def _require_columns(name: str, actual_columns: Iterable[str]) -> None:
    present = {column.lower() for column in actual_columns}
    if missing := [
        column for column in SOURCE_SCHEMAS[name].names if column not in present
    ]:
        raise MissingColumnError(
            f"The source table {name} has no column {', '.join(missing)}."
        )
