"""Tests for data quality checks and table profiling."""

import pytest
from pyspark.sql import functions as F

from cartilha.operators.small import small_table
from cartilha.quality import checks, profiles
from tests.support import NAN, assert_rows


@pytest.fixture
def table(spark):
    rows = [
        ("a", None),
        ("a", NAN),
        ("a", None),
        ("a", 1.0),
        (None, 2.0),
        (None, 3.0),
        ("", 4.0),
    ]
    return small_table(spark, rows, "key string, value double")


def test_duplicate_counts_use_null_safe_equality(table):
    exact_result = ("t", "exact_duplicates", "*", 2, False)
    key_result = ("t", "key_duplicates", "key", 4, False)
    assert_rows(
        checks.duplicate_checks(table, "t", ["key", "absent"]),
        [exact_result, key_result],
    )
    assert_rows(checks.key_check(table, "t", ["key", "absent"]), [key_result])


def test_key_check_is_skipped_when_all_key_columns_are_missing(table):
    exact_result = ("t", "exact_duplicates", "*", 2, False)
    assert_rows(checks.duplicate_checks(table, "t", ["absent"]), [exact_result])
    assert_rows(checks.key_check(table, "t", ["absent"]), [])


def test_null_checks_count_null_and_nan_but_not_empty_strings(table):
    assert_rows(
        checks.null_checks(table, "t", ["key", "absent", "value"]).drop(
            "dataset", "check_name"
        ),
        [("key", 2, False), ("absent", None, True), ("value", 3, False)],
    )
    report_df = checks.null_checks(table, "t", ["absent"])
    assert_rows(report_df, [("t", "critical_nulls", "absent", None, True)])


def test_referential_check_counts_orphan_rows_and_fails_on_missing_column(spark, table):
    parent_df = small_table(spark, [(None,), ("",)], "key string")
    for key, expected in {"key": (4, False), "value": (None, False)}.items():
        report_df = checks.referential_check(table, "t", parent_df, "o", key)
        assert_rows(report_df, [("t", "o", "referential_integrity", key, *expected)])


def test_duplicate_and_null_verdicts_are_independent(table):
    def get_verdicts(df):
        report_df = checks.checks_with_verdicts(df, "t", ["key"], ["key", "value"])
        return report_df.filter(F.col("check_name").endswith("verdict")).select(
            "check_name", "passed"
        )

    assert_rows(
        get_verdicts(table.limit(0)),
        [("duplicates_verdict", True), ("nulls_verdict", True)],
    )
    null_key_df = table.filter("value IN (1, 2)")
    assert_rows(
        get_verdicts(null_key_df),
        [("duplicates_verdict", True), ("nulls_verdict", False)],
    )


def test_null_profile_omits_percentages_that_round_to_zero(spark):
    row_id = F.col("id")
    df = spark.range(30_000).select(
        F.when(row_id > 0, 1).alias("rare"),
        F.when(row_id % 2 == 0, 1.0).otherwise(NAN).alias("half"),
    )
    assert_rows(profiles.null_profile(df), [("half", 50.0)])
    assert_rows(checks.null_checks(df, "t", ["rare"]).select("violations"), [(1,)])
