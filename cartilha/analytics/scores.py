"""Score distribution metrics. `states` has one row per municipality with its `sigla_uf`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score, is_respondent, score_level
from cartilha.functions.numbers import percent
from cartilha.operators.combining import run_concurrently
from cartilha.operators.joins import join_on, lookup
from cartilha.operators.ordered import mid_ranks, running_sum
from cartilha.schema import CUT_SCORE, LEVEL_SHARES, MUNICIPALITY_YEAR, STATE_YEAR
from cartilha.sources.scratch import materialize

# Floating-point tolerance for comparing a cumulative weight share with a percentile threshold.
_EPSILON = 1e-9


def compute_level_shares(students: DataFrame) -> DataFrame:
    """Compute mean score and nine level shares per municipality, year and network, as published."""
    share_exprs = [
        percent(F.count_if(F.col("level") == level), F.count("*")).alias(name)
        for level, name in enumerate(LEVEL_SHARES)
    ]
    return (
        students.filter(has_score())
        .withColumn("level", score_level())
        .groupBy(*MUNICIPALITY_YEAR, "rede")
        .agg(
            F.count("*").alias("scored"),
            F.avg("proficiencia").alias("media_portugues"),
            *share_exprs,
        )
    )


def compute_rates_by_cut_score(
    students: DataFrame,
    states: DataFrame,
    cut_scores: Sequence[int] = range(CUT_SCORE - 50, CUT_SCORE + 51, 5),
) -> DataFrame:
    """Compute each state's yearly rate for each of `cut_scores` in a single pass."""
    passing_cols = {cut: f"passing_{i}" for i, cut in enumerate(cut_scores)}
    count_exprs = [
        F.count_if(F.col("proficiencia") >= cut).alias(name)
        for cut, name in passing_cols.items()
    ]
    municipal_counts = (
        students.filter(has_score())
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(F.count("*").alias("scored"), *count_exprs)
    )
    cut_structs = [
        F.struct(
            F.lit(cut).cast("long").alias("cut_score"), F.sum(name).alias("passing")
        )
        for cut, name in passing_cols.items()
    ]
    return (
        join_on(municipal_counts, states, ["id_municipio"])
        .groupBy(*STATE_YEAR)
        .agg(F.sum("scored").alias("scored"), F.array(*cut_structs).alias("by_cut"))
        .select(*STATE_YEAR, "scored", F.inline("by_cut"))
        .select(*STATE_YEAR, "cut_score", "scored", "passing")
        .withColumn("rate", percent("passing", "scored"))
    )


def compute_weighted_percentiles(
    students: DataFrame,
    states: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute exact score percentiles per state and year using the sampling weights.

    `p<q>` is the lowest observed score whose cumulative weight reaches q percent of the total.
    """
    respondents = students.filter(is_respondent()).select(
        *MUNICIPALITY_YEAR, "proficiencia", "peso_aluno"
    )
    histogram = (
        lookup(respondents, states, ["id_municipio"])
        .groupBy(*STATE_YEAR, "proficiencia")
        .agg(F.count("*").alias("respondents"), F.sum("peso_aluno").alias("weight"))
    )
    cumulative_share = F.col("running") / F.col("total")
    percentile_exprs = [
        F.min(
            F.when(cumulative_share >= q / 100 - _EPSILON, F.col("proficiencia"))
        ).alias(f"p{q}")
        for q in percentiles
    ]
    return (
        running_sum(histogram, STATE_YEAR, ["proficiencia"], F.col("weight"))
        .groupBy(*STATE_YEAR)
        .agg(F.sum("respondents").alias("respondents"), *percentile_exprs)
    )


def compute_percentile_ranks(students: DataFrame) -> DataFrame:
    """Compute each score's exact national and municipal percentile rank within its year.

    Tied scores are assigned their mid-rank.
    """
    scores = materialize(
        students.filter(has_score() & F.col("ano").isNotNull()).select(
            "ano", "id_municipio", "id_aluno", "proficiencia"
        )
    )
    histogram = scores.groupBy("ano", "proficiencia").count()
    percentile = percent(F.col("running") - F.col("count") / 2, "total").alias(
        "national_percentile"
    )
    jobs = {
        "national": lambda: running_sum(
            histogram, ["ano"], ["proficiencia"], F.col("count")
        ),
        "municipal": lambda: mid_ranks(scores, MUNICIPALITY_YEAR, "proficiencia"),
    }
    ranked = run_concurrently(students.sparkSession, jobs)
    national_ranks = ranked["national"].select("ano", "proficiencia", percentile)
    return lookup(
        ranked["municipal"], national_ranks, ["ano", "proficiencia"], like=scores
    ).select(
        *scores.columns,
        "national_percentile",
        percent("position", "total").alias("municipal_percentile"),
    )
