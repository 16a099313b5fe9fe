"""Analytics queries over a directory of Parquet source tables.

If `lake` is provided, student records are read from its Silver layer; see `Assessment`.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.analytics import (
    rates,
    sampling,
    scores,
    sketches,
    targets,
    trends,
    updates,
)
from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import MUNICIPAL_TARGETS, NATIONAL_TARGETS, STATE_TARGETS
from cartilha.plans.gold import literacy_counts
from cartilha.sources.events import EVENTS
from cartilha.sources.lake import Lake


def targets_long(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return national, state and municipal targets in long format, with a row per target year."""
    assessment = Assessment.open(spark, sf_dir, lake)
    tables = [NATIONAL_TARGETS, STATE_TARGETS, MUNICIPAL_TARGETS]
    return targets.unpivot_targets(*map(assessment.published, tables))


def target_revisions(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find targets that changed from the previous edition."""
    return targets.find_target_revisions(targets_long(spark, sf_dir, lake))


def target_gap(spark: SparkSession, sf_dir: str, lake: Lake | None = None) -> DataFrame:
    """Compute the gap between each municipality's rate and its target for the same year."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return targets.compute_municipal_gaps(
        assessment.municipal_counts(), assessment.published(MUNICIPAL_TARGETS)
    )


def target_gap_ranking(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank below-target municipalities nationally and within their state."""
    states = Assessment.open(spark, sf_dir).municipality_states()
    return targets.rank_shortfalls(target_gap(spark, sf_dir, lake), states)


def state_targets_vs_results(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare each state's rate with its target and count municipalities that met their own."""
    assessment = Assessment.open(spark, sf_dir, lake)
    target_tables = assessment.published(STATE_TARGETS), assessment.published(
        MUNICIPAL_TARGETS
    )
    return targets.compute_state_gaps(
        assessment.municipal_counts(), assessment.municipality_states(), *target_tables
    )


def national_progress(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare the national rate with its target and flag years of stagnation or regression."""
    assessment = Assessment.open(spark, sf_dir, lake)
    counts = literacy_counts(assessment.students(), ["ano"])
    return trends.compute_national_trend(counts, assessment.published(NATIONAL_TARGETS))


def stagnation_streaks(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find municipalities whose rate was flat or fell for two or more consecutive years."""
    return trends.find_stagnation_periods(
        Assessment.open(spark, sf_dir, lake).municipal_counts()
    )


def rate_trend_2030(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Project each municipality's rate to 2030 and compute the slope needed to meet its target."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return trends.project_linear_trend(
        assessment.municipal_counts(), assessment.published(MUNICIPAL_TARGETS)
    )


def rate_change_decomposition(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Decompose each state's yearly change into within-municipality and composition effects."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return trends.decompose_rate_change(
        assessment.municipal_counts(), assessment.municipality_states()
    )


def repeater_progress(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Summarise status and score changes for students assessed in two consecutive years."""
    return trends.compute_repeater_transitions(
        Assessment.open(spark, sf_dir, lake).students()
    )


def rate_geography_rollup(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Roll up yearly rates to municipality, state, region and country level."""
    assessment = Assessment.open(spark, sf_dir, lake)
    geo_lookups = assessment.municipality_states(), assessment.states()
    return rates.rollup_rates_by_geography(assessment.municipal_counts(), *geo_lookups)


def weighted_rate_and_participation(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute participation, weighted rate and weighted mean score per municipality and year."""
    return rates.compute_weighted_rates(Assessment.open(spark, sf_dir, lake).students())


def school_ranking(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Rank schools by rate within their municipality and compare each with the municipal rate."""
    return rates.rank_schools(Assessment.open(spark, sf_dir, lake).students())


def network_gap(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compare municipal and state school network rates per municipality and year."""
    return rates.compare_network_rates(Assessment.open(spark, sf_dir, lake).students())


def literacy_inequality(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute inequality metrics for municipal rates per state and year."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return rates.compute_inequality_metrics(
        assessment.municipal_counts(), assessment.municipality_states()
    )


def score_level_shares(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Recompute the mean score and level shares from student scores, in the published layout."""
    return scores.compute_level_shares(Assessment.open(spark, sf_dir, lake).students())


def weighted_score_percentiles(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute exact weighted score percentiles per state and year."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return scores.compute_weighted_percentiles(
        assessment.students(), assessment.municipality_states()
    )


def student_percentile_rank(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute each score's national and municipal percentile rank within its year."""
    return scores.compute_percentile_ranks(
        Assessment.open(spark, sf_dir, lake).students()
    )


def cut_score_sensitivity(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute each state's rate with the cut score lowered or raised by up to 50 points."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return scores.compute_rates_by_cut_score(
        assessment.students(), assessment.municipality_states()
    )


def approx_distinct_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct students and schools by state and year, with subtotals and a total."""
    assessment = Assessment.open(spark, sf_dir)
    students = assessment.normalized("alunos")
    return sketches.estimate_distinct_students_and_schools(
        students, assessment.municipality_states()
    )


def approx_score_quantiles(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per municipality and year."""
    return sketches.estimate_score_quantiles(
        Assessment.open(spark, sf_dir, lake).students()
    )


def stratified_audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to ten students per municipality and year."""
    return sampling.draw_stratified_sample(
        Assessment.open(spark, sf_dir).normalized("alunos")
    )


def state_live_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's published rate and target, overridden by the latest update events."""
    assessment = Assessment.open(spark, sf_dir)
    latest_updates = updates.get_latest_updates(assessment.normalized(EVENTS))
    return updates.build_live_view(assessment.published(STATE_TARGETS), latest_updates)


def measurement_target_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each measurement with the target in effect at its event time."""
    return updates.join_targets_as_of(Assessment.open(spark, sf_dir).events())
