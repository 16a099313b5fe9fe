"""Approximate aggregations using fixed-size, mergeable sketches that scale to any group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score
from cartilha.operators.joins import lookup
from cartilha.schema import MUNICIPALITY_YEAR, STATE_YEAR

# 2^14 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14
# The quantile rank error is at most 1 / 1,000 of a group's row count.
QUANTILE_ACCURACY = 1_000


def estimate_distinct_students_and_schools(
    students: DataFrame, states: DataFrame
) -> DataFrame:
    """Estimate distinct students and schools by state and year, by state, by year, and overall.

    HyperLogLog sketches are built once per state and year, then merged for the coarser groupings.
    """
    id_cols = {"students": "id_aluno", "schools": "id_escola"}
    # Hash the IDs because sketches ignore empty strings. Hashes are also cheaper to shuffle.
    hashes = [
        F.when(F.isnotnull(key), F.xxhash64(key)).alias(name)
        for name, key in id_cols.items()
    ]
    sketches = (
        lookup(students.select(*MUNICIPALITY_YEAR, *hashes), states, ["id_municipio"])
        .groupBy(*STATE_YEAR)
        .agg(
            F.count("*").alias("row_count"),
            *[F.hll_sketch_agg(name, REGISTER_BITS).alias(name) for name in id_cols],
        )
    )
    scopes = F.lit(["state_year", "state", "year", "all"])
    return (
        sketches.cube(*STATE_YEAR)
        .agg(
            scopes[F.grouping_id().cast("int")].alias("scope"),
            F.sum("row_count").alias("row_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ],
        )
        .select("scope", *STATE_YEAR, "row_count", *id_cols)
    )


def estimate_score_quantiles(students: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per municipality and year."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "proficiencia", [q / 100 for q in percentiles], QUANTILE_ACCURACY
    )
    percentile_exprs = [
        F.col("quantiles")[i].alias(f"p{q}") for i, q in enumerate(percentiles)
    ]
    return (
        students.filter(has_score())
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(F.count("*").alias("scored"), quantiles.alias("quantiles"))
        .select(*MUNICIPALITY_YEAR, "scored", *percentile_exprs)
    )
