"""Literacy rates by geography, school and school network.

`counts` is the output of `literacy_counts` per municipality and year, and `states` has one row per
municipality with its `sigla_uf`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_label, is_literate, is_respondent
from cartilha.functions.numbers import percent, point_difference, rounded_percent
from cartilha.operators.joins import join_on, lookup
from cartilha.plans.gold import literacy_counts
from cartilha.schema import (
    MUNICIPAL_NETWORK,
    MUNICIPALITY_YEAR,
    PRESENT,
    STATE_NETWORK,
    STATE_YEAR,
)
from cartilha.sources.scratch import materialize


def compute_municipal_rates(counts: DataFrame) -> DataFrame:
    """Drop rows with a null municipality or year and add `rate`, rounded as published."""
    valid_counts = counts.dropna(subset=MUNICIPALITY_YEAR)
    return valid_counts.withColumn("rate", rounded_percent("literate", "students"))


def rollup_rates_by_geography(
    counts: DataFrame, states: DataFrame, regions: DataFrame
) -> DataFrame:
    """Roll up yearly rates to municipality, state, region and country level in a single pass.

    Null geography keys form their own groups, so every level sums to the same totals.
    """
    geo_cols = ["regiao", "sigla_uf", "id_municipio"]
    geo_levels = F.lit(["municipality", "state", "region", "country"])
    counts_with_geo = join_on(counts, states, ["id_municipio"])
    counts_with_geo = lookup(
        counts_with_geo, regions.select("sigla_uf", "regiao"), ["sigla_uf"]
    )
    return (
        counts_with_geo.groupingSets(
            [["ano", *geo_cols[:depth]] for depth in range(4)], "ano", *geo_cols
        )
        .agg(
            geo_levels[sum(map(F.grouping, geo_cols))].alias("geo_level"),
            F.sum("students").alias("students"),
            F.sum("literate").alias("literate"),
        )
        .select("geo_level", "ano", *geo_cols, "students", "literate")
        .withColumn("rate", rounded_percent("literate", "students"))
    )


def compute_weighted_rates(students: DataFrame) -> DataFrame:
    """Compute participation and sample-weighted rate and mean score per municipality and year."""
    is_present = has_label("presenca", PRESENT)
    weight = F.when(is_present & is_respondent(), F.col("peso_aluno"))
    return students.groupBy(*MUNICIPALITY_YEAR).agg(
        F.count("*").alias("students"),
        F.count_if(is_present).alias("present_students"),
        percent(F.count_if(is_present), F.count("*")).alias("participation"),
        F.count(weight).alias("respondents"),
        percent(F.sum(weight * is_literate().cast("int")), F.sum(weight)).alias(
            "weighted_rate"
        ),
        F.try_divide(F.sum(weight * F.col("proficiencia")), F.sum(weight)).alias(
            "weighted_score"
        ),
    )


def compare_network_rates(students: DataFrame) -> DataFrame:
    """Compute municipal and state network rates and their `gap` per municipality and year."""
    networks = {"municipal": MUNICIPAL_NETWORK, "state": STATE_NETWORK}
    count_exprs, rate_exprs = [], []
    for name, label in networks.items():
        in_network = has_label("rede", label)
        count_exprs.append(F.count_if(in_network).alias(f"{name}_students"))
        rate = rounded_percent(
            F.count_if(in_network & is_literate()), F.count_if(in_network)
        )
        rate_exprs.append(rate.alias(f"{name}_rate"))
    return (
        students.filter(F.col("rede").isin(*networks.values()))
        .dropna(subset=MUNICIPALITY_YEAR)
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(*count_exprs, *rate_exprs)
        .withColumn("gap", point_difference("municipal_rate", "state_rate"))
    )


def rank_schools(students: DataFrame, min_students: int = 10) -> DataFrame:
    """Rank schools by rate within their municipality and compare each with the municipal rate.

    Schools below `min_students` count towards the municipal rate but aren't ranked. Ranks are
    computed per distinct rate, so a window partition has at most 10,002 rows regardless of the
    number of schools.
    """
    group_keys = ["ano", "id_municipio"]
    is_ranked = F.col("id_escola").isNotNull() & (F.col("students") >= min_students)
    schools = materialize(
        literacy_counts(students.dropna(subset=group_keys), [*group_keys, "id_escola"])
        .withColumn("rate", F.when(is_ranked, rounded_percent("literate", "students")))
        .drop("total_alunos")
    )
    rate_histogram = schools.groupBy(*group_keys, "rate").agg(
        F.count("rate").alias("schools"),
        F.sum("students").alias("students"),
        F.sum("literate").alias("literate"),
    )
    window = Window.partitionBy(*group_keys)
    cumulative_schools = F.sum("schools").over(window.orderBy(F.desc("rate")))
    municipal_rate = rounded_percent(
        F.sum("literate").over(window), F.sum("students").over(window)
    )
    ranks = rate_histogram.select(
        *group_keys,
        "rate",
        (cumulative_schools - F.col("schools") + 1).alias("school_rank"),
        F.sum("schools").over(window).alias("ranked_schools"),
        point_difference("rate", municipal_rate).alias("difference"),
    )
    return lookup(schools.dropna().drop("literate"), ranks, [*group_keys, "rate"])


def compute_inequality_metrics(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the range and student-weighted mean and Gini of municipal rates per state and year.

    The Gini pairwise sum uses cumulative weights to avoid a self-join: each weighted rate is
    multiplied by the total weight below it minus the total weight above it. Equal rates are
    aggregated first, so a window partition has at most 10,001 rows.
    """
    rates = compute_municipal_rates(counts).filter(F.col("total_alunos") > 0)
    rate_histogram = (
        join_on(rates, states, ["id_municipio"])
        .groupBy(*STATE_YEAR, "rate")
        .agg(
            F.count("*").alias("municipalities"), F.sum("total_alunos").alias("weight")
        )
    )
    window = Window.partitionBy(*STATE_YEAR)
    weight = F.col("weight")
    rate = F.col("rate")
    cum_weight = F.sum(weight).over(window.orderBy(rate))
    weight_below = cum_weight - weight
    weight_above = F.sum(weight).over(window) - cum_weight
    weighted_sum = F.sum(weight * rate)
    pairwise_diff_sum = F.sum(weight * rate * F.col("balance"))
    return (
        rate_histogram.withColumn("balance", weight_below - weight_above)
        .groupBy(*STATE_YEAR)
        .agg(
            F.sum("municipalities").alias("municipalities"),
            (weighted_sum / F.sum(weight)).alias("mean_rate"),
            F.min(rate).alias("min_rate"),
            F.max(rate).alias("max_rate"),
            F.try_divide(pairwise_diff_sum, F.sum(weight) * weighted_sum).alias("gini"),
        )
    )
