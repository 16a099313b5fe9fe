"""Generic data profiling: table size, null percentages and the effects of cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.keys import KEY_NORMALIZERS, quoted
from cartilha.functions.numbers import rounded_percent
from cartilha.operators.cleaning import nans_to_nulls, normalize
from cartilha.operators.grouping import sum_by
from cartilha.operators.small import nested_literal


def volume(df: DataFrame) -> DataFrame:
    """Return one row with the DataFrame's `row_count` and `column_count`."""
    column_count = F.lit(len(df.columns)).cast("long")
    return df.agg(F.count("*").alias("row_count"), column_count.alias("column_count"))


def null_percents(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns an array of rounded null percentages, in `columns` order."""
    row_count = F.count("*")
    non_null_counts = F.array(*[F.count(quoted(name)) for name in columns])
    return F.transform(
        non_null_counts, lambda count: rounded_percent(row_count - count, row_count)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the `null_percent` for each `column_name`, treating NaN as null.

    Columns whose percentage rounds to 0 are omitted, so a few nulls in a large table are not
    reported. Use `null_checks` for exact counts.
    """
    names = nested_literal(df.columns, "array<string>")
    percents = F.map_from_arrays(names, null_percents(df.columns))
    return (
        nans_to_nulls(df)
        .agg(percents.alias("percents"))
        .select(F.explode("percents").alias("column_name", "null_percent"))
        .filter(F.col("null_percent") > 0)
    )


def differing_columns(columns: Sequence[str]) -> Column:
    """Build an aggregate that returns the comma-separated names of columns that vary in a group.

    A column is constant if it is entirely null, or has no nulls and its min equals its max. This
    uses constant memory regardless of group size.
    """
    names = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in columns
    ]
    return F.concat_ws(",", *names).alias("differing_columns")


def deduplication_counts(df: DataFrame) -> DataFrame:
    """Return one row of counts before and after cleaning, or no rows if there are no duplicates."""
    normalized = normalize(df)
    row_counts = sum_by(normalized, normalized.columns, {"_copies": F.lit(1)})
    return (
        row_counts.agg(
            F.sum("_copies").alias("rows_before"), F.count("*").alias("rows_after")
        )
        .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
        .filter(F.col("removed") > 0)
    )


def rewritten_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each `raw_key` that normalisation changes, with its `clean_key` and `row_count`."""
    key_counts = df.groupBy(F.col(key).alias("raw_key")).agg(
        F.count("*").alias("row_count")
    )
    clean_key = KEY_NORMALIZERS[key]("raw_key").alias("clean_key")
    return key_counts.select("raw_key", clean_key, "row_count").filter(
        "raw_key <> clean_key"
    )
