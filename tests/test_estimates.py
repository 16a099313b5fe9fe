"""Tests for sketches, sampling and bootstrap intervals, compared with exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.analytics import queries as analytics
from cartilha.analytics import sampling, sketches
from cartilha.models import bootstrap
from cartilha.models.queries import rate_bootstrap_interval
from cartilha.operators.small import small_table
from cartilha.plans.assessment import Assessment
from cartilha.sql_specs import sql_spec
from tests.support import assert_same_table, collect_rows, run_duckdb_sql


def run_sql_spec_by_group(spec_name: str, source_dir: str) -> dict:
    return {
        row[:2]: row[2]
        for row in collect_rows(run_duckdb_sql(sql_spec(spec_name), source_dir))
    }


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact_table = run_duckdb_sql(sql_spec("exact_distinct_counts"), source_dir)
    exact_counts = {row[:3]: row[3:] for row in collect_rows(exact_table)}
    estimates = collect_rows(analytics.approx_distinct_students(spark, source_dir))
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[3] == exact_counts[row[:3]][0]
        assert row[4:] == pytest.approx(exact_counts[row[:3]][1:], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, odd_tables):
    scores = run_sql_spec_by_group("municipal_scores", odd_tables)
    estimates = collect_rows(analytics.approx_score_quantiles(spark, odd_tables))
    assert len(estimates) == len(scores)
    for municipality, year, score_count, *quantiles in estimates:
        group_scores = np.array(scores[municipality, year])
        assert score_count == len(group_scores) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert (group_scores < estimate).sum() <= (
                probability + 0.01
            ) * score_count + 1
            assert (group_scores <= estimate).sum() >= (
                probability - 0.01
            ) * score_count - 1


def test_quantiles_for_single_large_group(spark):
    score_col = (F.col("id") * 7_919 % 300_000).cast("double").alias("proficiencia")
    group_cols = F.lit("m").alias("id_municipio"), F.lit(1).alias("ano")
    students_df = spark.range(300_000).select(*group_cols, score_col)
    (row,) = collect_rows(sketches.estimate_score_quantiles(students_df))
    assert row[3:] == pytest.approx((30_000, 150_000, 270_000), abs=3_000)


def test_audit_sample_covers_all_strata_and_is_unbiased(spark, medium_tables):
    strata = run_sql_spec_by_group("audit_strata", medium_tables)
    sample = collect_rows(analytics.stratified_audit_sample(spark, medium_tables))
    assert (
        len(set(sample))
        == len(sample)
        == sum(min(10, len(units)) for units in strata.values())
    )
    relative_ranks = []
    for municipality, year, student, size, weight in sample:
        assert (size, weight) == (len(strata[municipality, year]), size / min(10, size))
        relative_ranks.append((strata[municipality, year].index(student) + 0.5) / size)
    assert np.mean(relative_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, odd_tables):
    students_df = Assessment.open(spark, odd_tables).normalized("alunos")
    sample = sampling.draw_stratified_sample(students_df).toArrow()
    assert_same_table(
        sampling.draw_stratified_sample(students_df.union(students_df).repartition(7)),
        sample,
    )
    assert set(
        collect_rows(sampling.draw_stratified_sample(students_df, seed=1))
    ) != set(collect_rows(sample))


def assert_interval_matches_bootstrap(schools: np.ndarray, result: tuple) -> None:
    """Assert that the interval bounds are consistent with a much larger reference bootstrap."""
    school_count, rate, lower, upper = result
    literate_counts, student_counts = np.array(sorted(map(tuple, schools))).T
    assert (school_count, rate) == (
        len(schools),
        pytest.approx(100 * literate_counts.sum() / student_counts.sum()),
    )
    indices = np.random.default_rng(5).integers(
        school_count, size=(20_000, school_count)
    )
    rates = (
        100 * literate_counts[indices].sum(axis=1) / student_counts[indices].sum(axis=1)
    )
    bounds = np.quantile(rates, [0.005, 0.05, 0.95, 0.995], method="inverted_cdf")
    assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_bootstrap_intervals_match_reference(spark, odd_tables):
    schools = run_sql_spec_by_group("state_schools", odd_tables)
    intervals = collect_rows(rate_bootstrap_interval(spark, odd_tables))
    assert len(intervals) == len(schools)
    for row in intervals:
        assert_interval_matches_bootstrap(np.array(schools[row[:2]]), row[2:])


def test_state_split_into_blocks_is_resampled_as_single_group(spark, configure):
    schools = np.array([(i // 10, 9) for i in range(100)])
    rows = [
        (
            "m",
            2024,
            f"{school_index:03}",
            "id",
            "Sim" if student_index < literate_count else "Não",
        )
        for school_index, (literate_count, student_count) in enumerate(schools)
        for student_index in range(student_count)
    ]
    schema = "id_municipio string, ano long, id_escola string, id_aluno string, alfabetizado string"
    students_df = small_table(spark, rows, schema)
    states_df = small_table(spark, [], "id_municipio string, sigla_uf string")

    (row,) = collect_rows(
        bootstrap.bootstrap_rate_intervals(students_df, states_df, block_schools=16)
    )
    assert_interval_matches_bootstrap(schools, row[2:])
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rerun_df = bootstrap.bootstrap_rate_intervals(
        students_df.repartition(5), states_df, block_schools=16
    )
    assert collect_rows(rerun_df) == [row]


def test_block_draws_sum_to_school_count():
    draws = np.array(
        [bootstrap.draws_for_block(1, block, 100, 16, 4_000) for block in range(7)]
    )
    assert set(draws.sum(axis=0)) == {100}
    assert draws.mean(axis=1) == pytest.approx([16] * 6 + [4], abs=0.3)
