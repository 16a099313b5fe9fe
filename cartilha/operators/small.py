"""Transfer small datasets between Spark and the Python driver, with a row limit on collection."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_COLLECT_ROWS = 1_000_000


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small aggregate, such as one row per year, day or model term, to the driver.

    Raises `ValueError` above `limit` rows instead of exhausting memory or truncating the result.
    """
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but the data have more."
        )
    return rows


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal via JSON, as `lit` would send it to the JVM one element at a time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
