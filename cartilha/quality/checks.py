"""Generic pass/fail checks for duplicates, nulls in critical columns and referential integrity.

Every check returns rows of `dataset`, `check_name`, `column_names`, `violations` and `passed`.
`violations` is null when no count could be computed.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.keys import quoted
from cartilha.operators.cleaning import nans_to_nulls
from cartilha.operators.grouping import sum_by
from cartilha.operators.joins import coalesce_if_tiny, is_tiny_table, join_on, lookup
from cartilha.sources.scratch import materialize

ALL_COLUMNS = "*"


def duplicate_checks(df: DataFrame, dataset: str, key: Sequence[str] = ()) -> DataFrame:
    """Count exact duplicate rows and, if `key` is given, duplicate keys in a single scan.

    Three identical rows count as two duplicates. NaN is treated as null, and nulls compare equal.
    Key columns missing from `df` are ignored; if all are missing, the key check is skipped.
    """
    key = _existing_columns(df, key)
    return _build_report(
        _duplicate_totals(df, key), dataset, _duplicate_check_results(key)
    )


def key_check(df: DataFrame, dataset: str, key: Sequence[str]) -> DataFrame:
    """Run just the key check from `duplicate_checks`, reading and shuffling only key columns."""
    key = _existing_columns(df, key)
    key_counts = (
        nans_to_nulls(df).groupBy(*map(quoted, key)).agg(F.count("*").alias("_rows"))
    )
    totals = key_counts.agg(_sum_or_zero("_rows - 1").alias("surplus"))
    result = _check_result("key_duplicates", ",".join(key), F.col("surplus"))
    return _build_report(totals, dataset, [result] if key else [])


def null_checks(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    """Count null or NaN values in each of `columns`. Columns missing from `df` pass the check."""
    return _build_report(
        _null_totals(df, columns), dataset, _null_check_results(df, columns)
    )


def referential_check(
    df: DataFrame,
    dataset: str,
    reference_df: DataFrame,
    reference_dataset: str,
    key: str,
) -> DataFrame:
    """Count the rows whose `key` is not in `reference_df`, reported as `reference_dataset`.

    The check fails if either DataFrame lacks the key column, since the relationship cannot hold.
    """
    if key in df.columns and key in reference_df.columns:
        totals = orphan_count(df, reference_df, key)
        result = _check_result("referential_integrity", key, F.col("unmatched_rows"))
    else:
        totals = df.sparkSession.range(1)
        result = _check_result("referential_integrity", key, F.lit(None), F.lit(False))
    report = _build_report(totals, dataset, [result])
    reference_name = F.lit(reference_dataset).alias("reference_dataset")
    return report.select("dataset", reference_name, *report.columns[1:])


def orphan_count(df: DataFrame, reference_df: DataFrame, key: str) -> DataFrame:
    """Count the rows whose `key` is not in `reference_df`, as one row with `unmatched_rows`.

    The join is null-safe. If there are few reference keys, matched rows are filtered out in the
    scan stage. Otherwise rows are pre-aggregated by key, so that the join processes each key once
    regardless of skew.
    """
    reference_keys = coalesce_if_tiny(reference_df.select(quoted(key))).distinct()
    if is_tiny_table(reference_keys):
        unmatched = lookup(df, reference_keys, [key], "left_anti", null_matches=True)
        return unmatched.agg(F.count("*").alias("unmatched_rows"))
    key_counts = df.groupBy(quoted(key)).agg(F.count("*").alias("_rows"))
    unmatched = join_on(
        key_counts, reference_keys, [key], "left_anti", null_matches=True
    )
    return unmatched.agg(_sum_or_zero("_rows").alias("unmatched_rows"))


def checks_with_verdicts(
    df: DataFrame, dataset: str, key: Sequence[str], critical_columns: Sequence[str]
) -> DataFrame:
    """Run the duplicate and null checks, adding an overall result row for each type.

    Optimised for mostly clean data. Every duplicate row also has a duplicate key, so only the keys
    are shuffled to find candidate rows, and only those rows are compared on all columns.
    """
    df, key = nans_to_nulls(df), _existing_columns(df, key)
    candidates = df
    if key:
        candidates = lookup(
            df, find_duplicate_keys(df, key), key, "left_semi", null_matches=True
        )
    duplicate_results = _with_overall_result(
        "duplicates_verdict", _duplicate_check_results(key)
    )
    null_results = _with_overall_result(
        "nulls_verdict", _null_check_results(df, critical_columns)
    )
    return _build_report(
        _duplicate_totals(candidates, key), dataset, duplicate_results
    ).unionByName(
        _build_report(_null_totals(df, critical_columns), dataset, null_results)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Materialise and return the duplicated values of `key`, with their row counts in `_copies`."""
    key_counts = sum_by(df, key, {"_copies": F.lit(1)})
    return materialize(key_counts.filter("_copies > 1"))


def _duplicate_totals(df: DataFrame, key: list[str]) -> DataFrame:
    """Return one row with the `rows`, `distinct_rows` and `distinct_keys` counts."""
    df = nans_to_nulls(df)
    row_counts = sum_by(df, df.columns, {"_copies": F.lit(1)})
    key_counts = sum_by(
        row_counts, key, {"_rows": F.col("_copies"), "_distinct_rows": F.lit(1)}, df
    )
    return key_counts.agg(
        _sum_or_zero("_rows").alias("rows"),
        _sum_or_zero("_distinct_rows").alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
    )


def _null_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = [
        F.count_if(F.isnull(quoted(column)))
        for column in _existing_columns(df, columns)
    ]
    return nans_to_nulls(df).agg(F.array(*null_counts).alias("nulls"))


def _with_overall_result(name: str, results: list[Column]) -> list[Column]:
    all_passed = reduce(and_, [result["passed"] for result in results], F.lit(True))
    return [*results, _check_result(name, ALL_COLUMNS, F.lit(None), all_passed)]


def _duplicate_check_results(key: list[str]) -> list[Column]:
    rows = F.col("rows")
    results = [
        _check_result("exact_duplicates", ALL_COLUMNS, rows - F.col("distinct_rows"))
    ]
    if key:
        results.append(
            _check_result(
                "key_duplicates", ",".join(key), rows - F.col("distinct_keys")
            )
        )
    return results


def _null_check_results(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    present_columns = _existing_columns(df, columns)
    return [
        (
            _check_result(
                "critical_nulls", column, F.col("nulls")[present_columns.index(column)]
            )
            if column in present_columns
            else _check_result("critical_nulls", column, F.lit(None), F.lit(True))
        )
        for column in columns
    ]


def _check_result(
    name: str, columns: str, violations: Column, passed: Column | None = None
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(columns).alias("column_names"),
        violations.cast("long").alias("violations"),
        (violations == 0 if passed is None else passed).alias("passed"),
    )


def _build_report(totals: DataFrame, dataset: str, results: list[Column]) -> DataFrame:
    if not results:
        return _build_report(totals, dataset, [_check_result("", "", F.lit(0))]).limit(
            0
        )
    return totals.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*results)))


def _existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in df.columns]


def _sum_or_zero(expression: str) -> Column:
    return F.expr(f"coalesce(sum({expression}), 0)")
