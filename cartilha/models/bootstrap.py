"""Cluster bootstrap confidence intervals for state literacy rates.

Outcomes are correlated within a school, so the school is the sampling unit. Each state's schools
are split into blocks, and each resample's draws are allocated to blocks by recursive binomial
splitting (Sanders et al., "Efficient parallel random sampling", 2018). Every block recomputes the
same seeded splits, so no coordination is needed. The total number of draws equals the state's
school count exactly, whereas a Poisson bootstrap could be far off for a small state.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.operators.joins import lookup, get_shuffle_partitions
from cartilha.operators.ordered import running_sum
from cartilha.plans.gold import literacy_counts
from cartilha.schema import STATE_YEAR

SCHOOLS_PER_BLOCK = 512


def bootstrap_rate_intervals(
    students_df: DataFrame,
    states_df: DataFrame,
    num_resamples: int = 2_000,
    seed: int = 0,
    block_schools: int = SCHOOLS_PER_BLOCK,
) -> DataFrame:
    """Return the `schools` count, unrounded `rate` and 95% percentile interval per state-year."""
    with_state_df = lookup(
        students_df.dropna(subset=["id_escola", "ano"]), states_df, ["id_municipio"]
    )
    schools_df = literacy_counts(with_state_df, [*STATE_YEAR, "id_escola"]).drop(
        "total_alunos"
    )
    block_id = F.floor((F.col("running") - 1) / block_schools).alias("block")
    blocks_df = (
        running_sum(schools_df, STATE_YEAR, ["id_escola"], F.lit(1))
        .groupBy(*STATE_YEAR, F.col("total").alias("schools"), block_id)
        .agg(
            F.sort_array(F.collect_list(F.struct("students", "literate"))).alias(
                "members"
            )
        )
        .withColumn(
            "seed", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *STATE_YEAR), 1)
        )
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield _resample_block(
                    batch.slice(row_idx, 1), num_resamples, block_schools
                )

    schema = "sigla_uf string, ano long, schools long, resample long, students long, literate long"
    rate = F.col("rate")
    # Resample 0 is the observed sample. The collected array is bounded by `num_resamples`.
    resampled_rates = F.sort_array(F.collect_list(F.when(F.col("resample") > 0, rate)))
    tail_size = num_resamples // 40
    # Blocks are small but CPU-intensive, so prevent Spark from coalescing partitions by size.
    spark = students_df.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return (
        blocks_df.repartition(num_partitions, *STATE_YEAR, "block")
        .mapInArrow(resample_partition, schema)
        .groupBy(*STATE_YEAR, "schools", "resample")
        .agg(percent(F.sum("literate"), F.sum("students")).alias("rate"))
        .groupBy(*STATE_YEAR, "schools")
        .agg(
            F.max(F.when(F.col("resample") == 0, rate)).alias("rate"),
            resampled_rates[tail_size].alias("ci_low"),
            resampled_rates[num_resamples - 1 - tail_size].alias("ci_high"),
        )
    )


def draws_for_block(
    seed: int, block_id: int, num_schools: int, block_schools: int, num_resamples: int
) -> np.ndarray:
    """Return how many of each resample's `num_schools` draws are allocated to the given block."""
    draws = np.full(num_resamples, num_schools)
    start, end = 0, -(-num_schools // block_schools)
    while end - start > 1:
        mid = (start + end) // 2
        schools_in_range = min(end * block_schools, num_schools) - start * block_schools
        left_prob = (mid - start) * block_schools / schools_in_range
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_prob
        )
        draws, start, end = (
            (left_draws, start, mid)
            if block_id < mid
            else (draws - left_draws, mid, end)
        )
    return draws


def _resample_block(
    row: pa.RecordBatch, num_resamples: int, block_schools: int
) -> pa.RecordBatch:
    """Return a block's student and literate counts for the observed sample, then each resample."""
    seed, block_id, num_schools = (
        row[name][0].as_py() for name in ("seed", "block", "schools")
    )
    members = row["members"].flatten()
    draws = draws_for_block(seed, block_id, num_schools, block_schools, num_resamples)
    rng = np.random.default_rng([seed, block_id, block_id + 1])
    # Pad each resample with a zero-count sentinel school so that no `reduceat` segment is empty.
    offsets = np.cumsum(draws + 1) - (draws + 1)
    sampled_indices = rng.integers(len(members), size=draws.sum() + num_resamples)
    sampled_indices[offsets] = len(members)

    result = row.select([*STATE_YEAR, "schools"]).take(
        np.zeros(num_resamples + 1, dtype=int)
    )
    result = result.append_column("resample", pa.array(np.arange(num_resamples + 1)))
    for name in ("students", "literate"):
        counts = np.append(members.field(name), 0)
        totals = np.add.reduceat(counts.take(sampled_indices), offsets)
        result = result.append_column(name, pa.array(np.append(counts.sum(), totals)))
    return result
