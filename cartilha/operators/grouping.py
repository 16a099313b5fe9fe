"""High-cardinality aggregation, with nearly as many groups as rows, as in deduplication."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.keys import quoted
from cartilha.operators.joins import (
    PROBE_FRACTION,
    frequent_values,
    get_shuffle_partitions,
)

# Maximum on-disk bytes aggregated by one task. The in-memory size is tens of times larger.
TASK_BYTES_SETTING = "spark.cartilha.groupingTaskBytes"
DEFAULT_TASK_BYTES = 16 * 1024 * 1024

# The size Spark reports for a table without size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def sum_by(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Group by `keys` and sum each of the named `measures`, if any.

    A plain aggregation holds all groups of a file split in memory, then all those of a coalesced
    shuffle partition. So a large input is repartitioned first, with a task count based on its size.
    Only hot keys are pre-aggregated before the shuffle, to avoid skew. Detecting them takes a scan;
    if `df` is expensive to compute, pass a plain scan with most of the keys as `sample_source`.
    """
    dtypes = dict(df.dtypes)
    hashable_keys = [key for key in keys if "map<" not in dtypes.get(key, "")]
    num_tasks = _estimate_task_count(df)
    if not hashable_keys or not num_tasks:
        return _aggregate_sums(df, keys, measures)

    sample_source = df if sample_source is None else sample_source
    key_hash = F.xxhash64(
        F.lit(0),
        *[quoted(key) for key in hashable_keys if key in sample_source.columns],
    )
    sampled_hashes = sample_source.sample(PROBE_FRACTION, seed=0).select(
        key_hash.alias("value")
    )
    if hot_hashes := frequent_values(sampled_hashes, num_tasks):
        measure_cols = [measure.alias(name) for name, measure in measures.items()]
        non_skewed = df.filter(~key_hash.isin(hot_hashes)).select(
            *map(quoted, keys), *measure_cols
        )
        df = non_skewed.union(
            _aggregate_sums(df.filter(key_hash.isin(hot_hashes)), keys, measures)
        )
        measures = {name: F.col(name) for name in measures}
    return _aggregate_sums(
        df.repartition(num_tasks, *map(quoted, hashable_keys)), keys, measures
    )


def distinct(df: DataFrame, sample_source: DataFrame | None = None) -> DataFrame:
    """Remove duplicate rows. See `sum_by` for `sample_source`."""
    return sum_by(df, df.columns, {}, sample_source)


def _aggregate_sums(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    if not measures:
        return df.selectExpr(*map(quoted, keys)).dropDuplicates()
    sums = [F.sum(measure).alias(name) for name, measure in measures.items()]
    return df.groupBy(*map(quoted, keys)).agg(*sums)


def _estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the number of aggregation tasks, or return None for a small or streaming input."""
    if df.isStreaming:
        return None
    spark = df.sparkSession
    min_tasks = _input_bytes(df) / int(
        spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    if min_tasks <= 1:
        return None
    # Target a quarter of the per-task limit, as far as the session's shuffle partition count allows.
    preferred_tasks = max(4 * min_tasks, spark.sparkContext.defaultParallelism)
    return math.ceil(
        max(min_tasks, min(preferred_tasks, get_shuffle_partitions(spark)))
    )


def _input_bytes(df: DataFrame) -> int:
    """Return the size of the stored tables `df` reads. Join inputs are summed, not multiplied."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    relations = [
        s for s in sources if s.nodeName() in ("LogicalRelation", "HiveTableRelation")
    ]
    sizes = [relation.stats().sizeInBytes() for relation in relations]
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)
