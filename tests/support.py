"""Helpers for building small test tables and comparing results."""

import json
import math
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.schema import SOURCE_SCHEMAS

NAN = float("nan")


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source schema, filling missing columns with null."""
    assert all(row.keys() <= set(SOURCE_SCHEMAS[name].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[name]))


def make_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def append_parquet_file(
    source_dir: Path, name: str, rows: list[dict] | pa.Table
) -> None:
    """Append one Parquet file to a source table's directory."""
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write, then rename atomically, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(part_path)


def write_source_tables(source_dir: Path, **tables: list[dict] | pa.Table) -> str:
    """Write all source tables, leaving any not in `tables` empty."""
    for name in SOURCE_SCHEMAS:
        append_parquet_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def run_duckdb_sql(statement: str, source_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in `source_dir`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that no NaN values exist.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name in SOURCE_SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(statement).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to UTC."""
    table = _to_normalized_arrow(table)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the table has exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected):
        rows_match = all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{row} is not {expected_row}; {len(actual_rows)} rows against {len(expected)}"
    assert len(actual_rows) == len(expected)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's `read`, `shuffled` and `stored` row counts, set on exit from the event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    row_counts = Counter()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", attempt_id, uri, conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
    for metrics in filter(None, (event.get("Task Metrics") for event in events)):
        row_counts["read"] += metrics["Input Metrics"]["Records Read"]
        row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        row_counts["stored"] += metrics["Output Metrics"]["Records Written"]


def _to_normalized_arrow(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        (f.name, utc_type if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error rarely affects row order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [round(v, 6) if v == v else math.inf for v in row if isinstance(v, float)]
    return non_floats, [(value is None, value != value) for value in row], floats


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
