"""Queries that run the models on a directory of Parquet source tables.

Given a `lake`, a query reads the students from its Silver layer; see `Assessment`. The two
prediction queries save their held-out metrics as reports in that lake, or in a new one.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics.queries import targets_long
from cartilha.models import (
    backtest,
    booklets,
    bootstrap,
    clusters,
    factors,
    imputation,
    multilevel,
    outlook,
    prediction,
    raking,
    shrinkage,
)
from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import MUNICIPAL_RESULTS, MUNICIPAL_TARGETS
from cartilha.plans.gold import literacy_counts
from cartilha.sources.lake import Lake

HELD_OUT_YEAR = 2026
# Consecutive windows up to the last assessment, each matching its forecast horizon to 2030.
BACKTEST_ORIGINS = (2014, 2018, 2022)
BACKTEST_YEARS = 4


def rate_bootstrap_interval(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute a 95% bootstrap interval for each state's yearly rate, clustered by school."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return bootstrap.bootstrap_rate_intervals(
        assessment.students(), assessment.municipality_states()
    )


def weight_raking(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute factors that calibrate the weights to municipality and network enrolment."""
    return raking.raked_weights(Assessment.open(spark, sf_dir, lake).students())


def booklet_difficulty(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute each booklet's mean score, adjusted for school effects."""
    return booklets.compute_booklet_means(
        Assessment.open(spark, sf_dir, lake).students()
    )


def literacy_factor_model(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate the effects of year, state and network on the odds of being literate."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return factors.estimate_odds_ratios(
        assessment.students(), assessment.municipality_states()
    )


def school_rate_shrinkage(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Shrink school rates towards a prior fitted on all schools in the same year."""
    return shrinkage.smoothed_school_rates(
        Assessment.open(spark, sf_dir, lake).students()
    )


def multilevel_score_model(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Decompose each year's score variance into municipality, school and student components."""
    return multilevel.estimate_variance_components(
        Assessment.open(spark, sf_dir, lake).students()
    )


def absent_score_imputation(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate each municipality's rate under full attendance, with its uncertainty."""
    return imputation.impute_full_attendance_rates(
        Assessment.open(spark, sf_dir, lake).students()
    )


def municipality_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group municipality-years into five clusters by their score level distribution."""
    return clusters.cluster_level_profiles(
        Assessment.open(spark, sf_dir).published(MUNICIPAL_RESULTS)
    )


def next_year_rate_model(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each municipality's predicted and actual rates for the held-out year."""
    assessment = Assessment.open(spark, sf_dir, lake)
    inputs = assessment.municipal_counts(), assessment.municipality_states()
    predictions = prediction.predict_rates(*inputs, HELD_OUT_YEAR).dropna(
        subset="actual_rate"
    )
    (lake or Lake.fresh(spark)).save_report(
        "rate_model", prediction.evaluate_rate_predictions(predictions)
    )
    return predictions


def target_risk_model(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return each municipality's risk of missing the held-out year's target, and the outcome."""
    assessment = Assessment.open(spark, sf_dir, lake)
    inputs = (
        assessment.municipal_counts(),
        assessment.municipality_states(),
        assessment.published(MUNICIPAL_TARGETS),
    )
    predictions = prediction.predict_risks(*inputs, HELD_OUT_YEAR).dropna(
        subset="missed"
    )
    (lake or Lake.fresh(spark)).save_report(
        "risk_model", prediction.evaluate_risk_predictions(predictions)
    )
    return predictions


def target_outlook_2030(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return consistent municipal, state and national forecasts, with target probabilities."""
    assessment = Assessment.open(spark, sf_dir, lake)
    inputs = assessment.municipal_counts(), assessment.municipality_states()
    return outlook.rate_outlook(*inputs, targets_long(spark, sf_dir, lake))


def outlook_backtest(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backtest the forecasts on past years, reporting bias, error and interval coverage."""
    assessment = Assessment.open(spark, sf_dir, lake)
    counts = literacy_counts(
        assessment.students().unionByName(assessment.earlier_students())
    )
    states = assessment.municipality_states()
    return backtest.compute_forecast_errors(
        counts, states, BACKTEST_ORIGINS, BACKTEST_YEARS
    )
