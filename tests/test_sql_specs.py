"""Check that every query with an exact result matches its SQL spec run in DuckDB."""

import pytest

from cartilha.catalog import QUERIES
from cartilha.sql_specs import has_sql_spec, sql_spec
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_rows,
    run_duckdb_sql,
    write_source_tables,
)

QUERIES_WITH_SQL_SPEC = [name for name in QUERIES if has_sql_spec(name)]

# Queries that use a different plan on large tables: salted joins or groups split across partitions.
SIZE_DEPENDENT_QUERIES = [
    "extract_students",
    "orphan_rows",
    "unmatched_count",
    "orphan_successor_codes",
    "orphan_repair_job",
    "student_integration_job",
    "school_score_anomalies",
    "school_ranking",
    "target_gap_ranking",
    "weighted_score_percentiles",
    "student_percentile_rank",
    "measurement_target_asof",
    "stream_events_vs_targets",
    "stream_below_target_alerts",
]

# Queries with data-dependent control flow, which could fail on empty input.
DATA_DEPENDENT_QUERIES = [
    "lake_full_run",
    "event_file_compaction",
    "student_integration_job",
    "orphan_repair_job",
    "keyed_events_to_silver",
    "municipality_code_lineage",
    "snapshot_diff",
    "student_upsert",
    "gold_incremental_refresh",
    "stream_clean_events",
    "stream_current_state",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_spec(spark, odd_tables, written_plans, name):
    result_df = QUERIES[name](spark, odd_tables)
    assert_same_table(result_df, run_duckdb_sql(sql_spec(name), odd_tables))
    plans = [*written_plans, get_physical_plan(result_df)]
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert not any(operator in plan for plan in plans)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_sql_spec(spark, odd_tables, as_if_large, name):
    assert_same_table(
        QUERIES[name](spark, odd_tables), run_duckdb_sql(sql_spec(name), odd_tables)
    )


@pytest.mark.parametrize("name", DATA_DEPENDENT_QUERIES)
def test_query_on_empty_tables(spark, tmp_path, name):
    empty_tables = write_source_tables(tmp_path)
    assert_same_table(
        QUERIES[name](spark, empty_tables), run_duckdb_sql(sql_spec(name), empty_tables)
    )


@pytest.mark.parametrize("name", ["rate_by_year", "indicator_in_year_order"])
def test_sorted_query_matches_sql_row_order(spark, odd_tables, name):
    expected = run_duckdb_sql(
        f"{sql_spec(name)} ORDER BY ano NULLS LAST, 1 NULLS LAST", odd_tables
    )
    assert collect_rows(QUERIES[name](spark, odd_tables)) == collect_rows(expected)


def test_preview_returns_five_rows_from_extract(spark, odd_tables):
    extract = [
        repr(row)
        for row in collect_rows(
            run_duckdb_sql(sql_spec("extract_students"), odd_tables)
        )
    ]
    preview = [
        repr(row)
        for row in collect_rows(QUERIES["preview_students"](spark, odd_tables))
    ]
    assert len(preview) == 5
    assert all(preview.count(row) <= extract.count(row) for row in preview)
