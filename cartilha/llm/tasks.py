"""Helpers for running vectorized code in Spark tasks, on text chunks that fit in worker memory."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Vectorized code needs tens of bytes of memory per byte of text, so input is chunked to this size.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

MODEL_LIMIT_BYTES = 256 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit.

    The default is 64 MB, and the executor and each of its workers hold several copies of a batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about CHUNK_BYTES, without splitting any text."""
    sizes = (
        pc.binary_length(texts).to_numpy().astype(np.int64) + CHUNK_BYTES // CHUNK_ROWS
    )
    _, starts = np.unique((np.cumsum(sizes) - sizes) // CHUNK_BYTES, return_index=True)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def apply_text_udf(
    func: Callable[[pa.Array], Mapping[str, Any]], schema_ddl: str, column: str = "text"
) -> Column:
    """Apply `func` to text chunks, building a struct. It must give one value per field per text."""
    limit_arrow_batch_size(SparkSession.active())
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(func, iter_text_chunks(batch)):
                columns = [
                    to_arrow_array(result[field.name], field.type)
                    for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return F.arrow_udf(process_batches, schema)(sanitize_text(column))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it doesn't collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def apply_with_temp_column(
    df: DataFrame, value: Column, transform: Callable[[DataFrame, Column], DataFrame]
) -> DataFrame:
    """Apply `transform` to `df` and a temporary column that evaluates `value` once per row.

    The optimizer would inline a plain column's expression into every filter that uses it.
    """
    name = unique_column_name(df, "value")
    return transform(
        df.withColumn(name, F.explode_outer(F.array(value))), F.col(name)
    ).drop(name)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of that name."""
    names = df.select(struct).schema[0].dataType.names
    return apply_with_temp_column(
        df,
        struct,
        lambda temp_df, value: temp_df.withColumns({n: value[n] for n in names}),
    )


def sum_over_batches(
    df: DataFrame, aggregate_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Compute a vector of length `size` for each batch of `df`, and sum the vectors in Spark."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(aggregate_batch, batches), np.zeros(size))
        yield pa.record_batch(
            {"position": np.flatnonzero(total), "value": total[total != 0]}
        )

    limit_arrow_batch_size(df.sparkSession)
    partial_sums = df.mapInArrow(sum_partition, "position long, value double")
    result = np.zeros(size)
    for position, value in partial_sums.groupBy("position").sum("value").collect():
        result[position] = value
    return result


def broadcast(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model along with its class definition. Raises ValueError if it is too large."""
    pickled = cloudpickle.dumps(model)
    if len(pickled) > MODEL_LIMIT_BYTES:
        raise ValueError(
            f"A model of {len(pickled):,} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(_Pickled(pickled))


class _Pickled:
    """Unpickles to the wrapped value. A plain broadcast would pickle classes by reference only."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)
