"""Year-over-year trends. Each window partition has one row per year for a geography or student."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.analytics.rates import compute_municipal_rates
from cartilha.analytics.targets import with_target_gap
from cartilha.functions.literacy import is_literate
from cartilha.functions.numbers import clamp_percent, finite, percent, point_difference
from cartilha.operators.joins import join_on
from cartilha.plans.gold import NATIONAL_RATE, yearly_rates
from cartilha.schema import (
    FINAL_TARGET_YEAR,
    MUNICIPALITY_YEAR,
    STATE_YEAR,
    STUDENT_KEY,
    TARGET_PREFIX,
)

# A national rate change of less than this many percentage points counts as stagnation.
STAGNATION_POINTS = 0.5
# Floating-point tolerance for comparing a projected rate with its target.
_EPSILON = 1e-6


def previous_year_value(column: str, *keys: str) -> Column:
    """Return `column` for the previous calendar year, or null if that year has no row for `keys`."""
    return F.max(column).over(
        Window.partitionBy(*keys).orderBy("ano").rangeBetween(-1, -1)
    )


def compute_national_trend(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the national rate, target gap and trend (progress, stagnation or regression)."""
    change = F.col("rate_change")
    trend = (
        F.when(change >= STAGNATION_POINTS, "progress")
        .when(change <= -STAGNATION_POINTS, "regression")
        .when(change.isNotNull(), "stagnation")
    )
    rates = (
        yearly_rates(counts.dropna(subset="ano"))
        .withColumnRenamed(NATIONAL_RATE, "rate")
        .withColumn(
            "rate_change", point_difference("rate", previous_year_value("rate"))
        )
        .withColumn("trend", trend)
    )
    return with_target_gap(rates, targets, ["ano"])


def find_stagnation_periods(counts: DataFrame, min_years: int = 2) -> DataFrame:
    """Find each municipality's runs of at least `min_years` years without a rate increase."""
    stagnant_years = (
        compute_municipal_rates(counts)
        .withColumn("previous", previous_year_value("rate", "id_municipio"))
        .filter(F.col("rate") <= F.col("previous"))
    )
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    row_number = F.row_number().over(Window.partitionBy("id_municipio").orderBy("ano"))
    return (
        stagnant_years.withColumn("series", F.col("ano") - row_number)
        .groupBy("id_municipio", "series")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            F.count("*").alias("stalled_years"),
            F.min_by("previous", "ano").alias("start_rate"),
            F.max_by("rate", "ano").alias("end_rate"),
        )
        .filter(F.col("stalled_years") >= min_years)
        .drop("series")
    )


def project_linear_trend(
    counts: DataFrame,
    targets: DataFrame,
    year: int = FINAL_TARGET_YEAR,
    min_years: int = 3,
) -> DataFrame:
    """Extrapolate each municipality's least-squares trend to `year` and compare it with the target.

    The target comes from the latest edition that has one for `year`. `required_slope` is the
    yearly increase needed to reach it from the latest rate.
    """
    years_to_target = (year - F.col("ano")).cast("double")
    slope = F.regr_slope("rate", -years_to_target)
    projections = (
        compute_municipal_rates(counts)
        .groupBy("id_municipio")
        .agg(
            F.count("*").alias("year_count"),
            slope.alias("slope"),
            clamp_percent(F.avg("rate") + slope * F.avg(years_to_target)).alias(
                "projected_rate"
            ),
            F.max_by("rate", "ano").alias("latest_rate"),
            F.min(years_to_target).alias("years_left"),
        )
        .filter(F.col("year_count") >= min_years)
    )
    latest_targets = (
        targets.select(
            "id_municipio", "ano", F.col(f"{TARGET_PREFIX}{year}").alias("target")
        )
        .dropna()
        .groupBy("id_municipio")
        .agg(F.max_by("target", F.struct("ano", "target")).alias("target"))
    )
    target = F.col("target")
    years_left = F.col("years_left")
    required_slope = F.when(
        years_left > 0, (target - F.col("latest_rate")) / years_left
    )
    return (
        join_on(projections, latest_targets, ["id_municipio"])
        .withColumn("required_slope", required_slope)
        .withColumn("on_track", F.col("projected_rate") >= target - _EPSILON)
        .drop("latest_rate", "years_left")
    )


def decompose_rate_change(counts: DataFrame, states: DataFrame) -> DataFrame:
    """Apply the Kitagawa (1955) decomposition to each state's yearly `rate_change`.

    `within_change` is the sum of municipal rate changes, weighted by each municipality's mean share
    of the state's students. `composition_change` is the residual: shifts in student shares between
    municipalities, and municipalities entering or leaving the data. Values are not rounded.
    """
    prev_counts = {
        name: previous_year_value(name, "id_municipio")
        for name in ("literate", "students")
    }
    change = percent("literate", "students") - percent(*prev_counts.values())
    municipal_changes = counts.dropna(subset=MUNICIPALITY_YEAR).withColumns(
        {
            "by_now": change * F.col("students"),
            "by_before": change * prev_counts["students"],
        }
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("students", "literate", "by_now", "by_before")
    ]
    changes_with_state = join_on(
        municipal_changes, states.dropna(), ["id_municipio"], "inner"
    )
    state_totals = changes_with_state.groupBy(*STATE_YEAR).agg(*sum_exprs)

    prev_students = previous_year_value("students", "sigla_uf")
    within_change = (
        F.col("by_now") / F.col("students") + F.col("by_before") / prev_students
    ) / 2
    return (
        state_totals.withColumn("rate", percent("literate", "students"))
        .select(
            *STATE_YEAR,
            "rate",
            (F.col("rate") - previous_year_value("rate", "sigla_uf")).alias(
                "rate_change"
            ),
            F.zeroifnull(within_change).alias("within_change"),
        )
        .dropna(subset="rate_change")
        .withColumn("composition_change", F.col("rate_change") - F.col("within_change"))
    )


def compute_repeater_transitions(students: DataFrame) -> DataFrame:
    """Summarise status transitions and mean scores for students assessed in two consecutive years.

    A student with multiple rows in a year counts as literate if any row is marked literate, and
    their highest score is used.
    """
    student_years = (
        students.dropna(subset=STUDENT_KEY)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.bool_or(is_literate()).alias("literate_after"),
            F.max(finite("proficiencia")).alias("after"),
        )
    )
    transitions = student_years.select(
        "*",
        previous_year_value("literate_after", "id_aluno").alias("literate_before"),
        previous_year_value("after", "id_aluno").alias("before"),
    ).dropna(subset="literate_before")
    has_both_scores = F.col("before").isNotNull() & F.col("after").isNotNull()
    return transitions.groupBy("ano", "literate_before", "literate_after").agg(
        F.count("*").alias("students"),
        F.count_if(has_both_scores).alias("scored"),
        F.avg(F.when(has_both_scores, F.col("before"))).alias("mean_score_before"),
        F.avg(F.when(has_both_scores, F.col("after"))).alias("mean_score_after"),
    )
