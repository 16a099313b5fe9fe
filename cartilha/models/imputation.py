"""Estimate municipal literacy rates under full attendance by imputing missing scores.

Scores are assumed to be missing at random within each school. The multilevel model provides
partial pooling: schools with few scores shrink towards their municipality's mean, and
municipalities with few towards the national mean. Estimates are closed-form and need no sampling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import Z_95, normal_cdf, normal_density, percent
from cartilha.models.multilevel import fit_variances, compute_school_statistics
from cartilha.operators.joins import lookup
from cartilha.schema import CUT_SCORE, MUNICIPALITY_YEAR
from cartilha.sources.scratch import materialize


def impute_full_attendance_rates(
    students_df: DataFrame, absent_score_penalty: float = 0.0
) -> DataFrame:
    """Return imputed literacy rates per municipality and year, based on the cut score.

    `observed_rate` covers the `scored` students. `estimated_rate` also includes the `imputed` ones,
    whose expected score is `imputed_mean_score`. Its `standard_error` and 95% interval account for
    both student-level variance and uncertainty in the school and municipality effects.

    For sensitivity analysis, `absent_score_penalty` lowers the expected score of absent students by
    that many points. Under any assumption, the true rate lies between `lowest_rate` (no absent
    student is literate) and `highest_rate` (all are). If a year has too little data to fit the
    model, municipalities with missing scores get only these bounds.
    """
    schools_df = materialize(
        compute_school_statistics(students_df.dropna(subset=MUNICIPALITY_YEAR))
    )
    model_df = fit_variances(schools_df).drop("scored", "schools", "municipalities")
    predicted_df = _estimate_school_means(lookup(schools_df, model_df, ["ano"]))
    predicted_df = predicted_df.withColumn(
        "level", F.col("level") - absent_score_penalty
    )

    num_missing = F.col("students") - F.col("scored")
    school_var = F.col("own_variance")
    shared_var = F.col("shared_variance")
    stddev = F.sqrt(F.col("student_variance") + school_var + shared_var)
    prob, slope = F.col("chance"), F.col("slope")
    probs_df = predicted_df.withColumn(
        "z", (F.col("level") - CUT_SCORE) / stddev
    ).withColumns({"chance": normal_cdf("z"), "slope": normal_density("z") / stddev})
    # Add covariance terms to the Bernoulli variance: error in a school's mean is shared by all its
    # missing students, and error in a municipality's effect is shared by all its schools.
    independent_var = num_missing * (
        prob * (1 - prob) + slope**2 * ((num_missing - 1) * school_var - shared_var)
    )
    variance = (
        F.sum(independent_var) + F.sum(num_missing * slope * F.sqrt(shared_var)) ** 2
    )
    is_complete = F.sum(num_missing) == 0
    totals_df = probs_df.groupBy(*MUNICIPALITY_YEAR).agg(
        *[F.sum(name).alias(name) for name in ("students", "scored", "passing")],
        F.try_divide(F.sum(num_missing * F.col("level")), F.sum(num_missing)).alias(
            "imputed_mean_score"
        ),
        F.when(is_complete, 0.0).otherwise(F.sum(num_missing * prob)).alias("expected"),
        F.when(is_complete | (variance < 0), 0.0)
        .otherwise(F.sqrt(variance))
        .alias("deviation"),
    )

    estimate = percent(F.col("passing") + F.col("expected"), "students")
    standard_error = percent("deviation", "students")
    lower_bound = percent("passing", "students")
    upper_bound = percent(F.col("passing") + num_missing, "students")
    return totals_df.select(
        *MUNICIPALITY_YEAR,
        "students",
        "scored",
        num_missing.alias("imputed"),
        percent("passing", "scored").alias("observed_rate"),
        "imputed_mean_score",
        estimate.alias("estimated_rate"),
        standard_error.alias("standard_error"),
        F.greatest(estimate - Z_95 * standard_error, lower_bound).alias("ci_low"),
        F.least(estimate + Z_95 * standard_error, upper_bound).alias("ci_high"),
        lower_bound.alias("lowest_rate"),
        upper_bound.alias("highest_rate"),
    )


def _estimate_school_means(schools_df: DataFrame) -> DataFrame:
    """Add each school's posterior mean score, `level`, and its two variance components.

    `own_variance` is school-specific; `shared_variance` comes from the municipality effect.
    """
    num_scored = F.col("scored")
    municipality_variance = F.col("municipality_variance")
    # A school's mean is weighted by precision for the municipality effect, reliability for its own.
    precision = num_scored / (
        num_scored * F.col("school_variance") + F.col("student_variance")
    )
    reliability = precision * F.col("school_variance")
    residual = F.coalesce(F.col("mean") - F.col("model_mean"), F.lit(0.0))

    municipality_stats_df = schools_df.groupBy(*MUNICIPALITY_YEAR).agg(
        F.sum(precision).alias("precision"), F.sum(precision * residual).alias("pull")
    )
    effect_variance = municipality_variance / (
        1 + municipality_variance * F.col("precision")
    )
    effect = effect_variance * F.col("pull")
    return lookup(schools_df, municipality_stats_df, MUNICIPALITY_YEAR).withColumns(
        {
            "level": F.col("model_mean")
            + reliability * residual
            + (1 - reliability) * effect,
            "own_variance": (1 - reliability) * F.col("school_variance"),
            "shared_variance": (1 - reliability) ** 2 * effect_variance,
        }
    )
