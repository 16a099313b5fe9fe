"""Order-dependent operations for groups that are too large for one task.

A window partitioned by year or state sorts each group in a single task. The running aggregates
here instead range-partition the rows into slices of roughly equal size. Each slice is scanned
independently and offset by the aggregate of its group's preceding slices.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first `n` rows of each group.

    Spark pushes rank limits of up to 1,000 below the shuffle, so each task shuffles at most `n`
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    ranked = df.withColumn("_position", row_number)
    return ranked.filter(F.col("_position") <= n).drop("_position")


def running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `value`, and the group's `total`.

    Rows that tie on `order_by` share a partition, so aggregate ties first or add a tie-breaker
    column. A running sum of 1 gives row numbers. `scratch_dir` is passed to `materialize`.
    """
    return _running_aggregate(
        df,
        group_by,
        order_by,
        value,
        F.sum,
        lambda a, b: F.coalesce(a + b, a, b),
        scratch_dir,
    )


def running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
) -> DataFrame:
    """Add the `running` and `total` maximum of `value`, ignoring nulls. See `running_sum`."""
    return _running_aggregate(df, group_by, order_by, value, F.max, F.greatest, None)


def mid_ranks(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Add `position`, the group's count of lower values plus half the ties, and its `total`."""
    sliced = _slice_with_offsets(df, group_by, [column], F.lit(1), F.sum, None)
    window = Window.partitionBy("_piece").orderBy(column)
    local_rank = (F.rank().over(window) - 1 + F.count("*").over(window)) / 2
    position = (F.zeroifnull("_carried") + local_rank).alias("position")
    return sliced.select(*df.columns, position, "total")


def medians(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return each group's exact `median`, ignoring nulls. Even counts average the middle two."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(*group_by, column).count()
    doubled_running_count = 2 * F.col("running")
    lower = F.min(F.when(doubled_running_count >= F.col("total"), F.col(column)))
    upper = F.min(F.when(doubled_running_count > F.col("total"), F.col(column)))
    return (
        running_sum(counts, group_by, [column], F.col("count"))
        .groupBy(*group_by)
        .agg(((lower + upper) / 2).alias("median"))
    )


def _running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
    scratch_dir: str | None,
) -> DataFrame:
    sliced = _slice_with_offsets(df, group_by, order_by, value, aggregate, scratch_dir)
    w = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = combine(F.col("_carried"), aggregate(value).over(w))
    return sliced.select(*df.columns, running.alias("running"), "total")


def _slice_with_offsets(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    aggregate: Callable[[Column | str], Column],
    scratch_dir: str | None,
) -> DataFrame:
    """Range-partition `df` and add the `_piece` key, its `_carried` offset and group `total`."""
    # Range boundaries are sampled, so materialize the partitions before two plans read them.
    ranged = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # `_piece` identifies one group within one slice. Using a struct makes the join null-safe, and
    # the join output is already partitioned as the window requires.
    sliced = materialize(ranged, scratch_dir).withColumn(
        "_piece", F.struct(*group_by, "_slice")
    )

    partial_aggs = sliced.groupBy("_piece").agg(aggregate(value).alias("_value"))
    group_window = Window.partitionBy(*[F.col("_piece")[key] for key in group_by])
    preceding = group_window.orderBy("_piece._slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partial_aggs.select(
        "_piece",
        aggregate("_value").over(preceding).alias("_carried"),
        aggregate("_value").over(group_window).alias("total"),
    )
    return sliced.join(offsets, "_piece")
