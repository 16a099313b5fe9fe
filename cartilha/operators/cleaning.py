"""Generic Bronze-to-Silver cleaning for batch and streaming DataFrames."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from cartilha.functions.keys import KEY_NORMALIZERS, quoted
from cartilha.functions.numbers import nan_to_null
from cartilha.operators.grouping import distinct


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case the column names. Raises ValueError if the results collide."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(f"Column names collide once tidied: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def normalize_keys(df: DataFrame) -> DataFrame:
    """Convert any state and municipality key columns to their canonical format."""
    keys = [name for name in df.columns if name in KEY_NORMALIZERS]
    float_keys = set(keys) & set(_float_columns(df))
    if float_keys:
        raise TypeError(
            f"Keys must be text or whole numbers: {', '.join(sorted(float_keys))}"
        )
    return df.withColumns({key: KEY_NORMALIZERS[key](key) for key in keys})


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    return df.withColumns(
        {name: nan_to_null(quoted(name)) for name in _float_columns(df)}
    )


def normalize(df: DataFrame) -> DataFrame:
    """Normalize column names, keys and NaNs without dropping any rows."""
    return nans_to_nulls(normalize_keys(normalize_column_names(df)))


def clean(df: DataFrame) -> DataFrame:
    """Normalize and deduplicate a DataFrame. Nulls are neither filled nor dropped.

    Heavily duplicated rows are deduplicated within each task before the shuffle to avoid skew.
    """
    return distinct_rows(normalize(df))


def distinct_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Deduplicate a batch or a stream. `keys`, if given, must determine all other columns.

    Spark sends all duplicates of a streaming row to one task, so each Arrow record batch is
    deduplicated before the shuffle.
    """
    if keys is None and not df.isStreaming:
        return distinct(df)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduped = (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    )
    return locally_deduped.dropDuplicates(keys)


def select_by_prefix(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Select `keys`, followed by the columns that start with `prefix` in schema order."""
    prefixed_cols = [name for name in df.columns if name.startswith(prefix)]
    return df.select(*keys, *map(quoted, prefixed_cols))


def _float_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
