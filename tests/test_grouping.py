"""Tests that large tables are aggregated in many small tasks, never a whole file split per task."""

import re

import pytest

from cartilha.catalog import QUERIES
from cartilha.operators.cleaning import clean
from cartilha.operators.grouping import TASK_BYTES_SETTING
from cartilha.quality.checks import duplicate_checks, find_duplicate_keys
from cartilha.sql_specs import sql_spec
from tests.support import (
    NAN,
    assert_same_table,
    get_physical_plan,
    rows_moved,
    run_duckdb_sql,
    write_source_tables,
)


@pytest.fixture
def sources(tmp_path, configure) -> str:
    """Write synthetic students with duplicates, lowering the task size so the table counts as large."""
    configure({TASK_BYTES_SETTING: "3000"})
    rows = [
        {
            "ano": 2024,
            "id_municipio": f"{n % 3:07}",
            "id_aluno": str(n),
            "peso_aluno": n / 7,
        }
        for n in range(2_000)
    ]
    near_duplicates = [
        rows[0] | {"peso_aluno": -0.0},
        rows[1] | {"id_municipio": " 1", "proficiencia": NAN},
    ]
    return write_source_tables(
        tmp_path, alunos=[*rows, *rows[:50], *near_duplicates, {}, {}]
    )


def assert_repartitioned_before_aggregation(
    plans: list[str], key_pattern: str = "id_aluno"
) -> None:
    """Assert that rows are repartitioned by key before aggregation, above the session's four partitions."""
    exchange_pattern = (
        rf"Exchange hashpartitioning\(.*{key_pattern}.*, (\d+)\), (\w+).*\n(.*)"
    )
    shuffles = re.findall(exchange_pattern, "\n".join(plans))
    assert shuffles
    assert all(
        int(partitions) > 4 and origin == "REPARTITION_BY_NUM"
        for partitions, origin, _ in shuffles
    )
    assert any("Aggregate" not in child_node for *_, child_node in shuffles)


def test_skewed_rows_are_deduplicated_before_shuffle(spark, tmp_path, configure):
    configure({TASK_BYTES_SETTING: "2000"})
    spark.range(100_000).selectExpr("least(id, 1000) AS n").write.parquet(
        f"{tmp_path}/numbers"
    )
    with rows_moved(spark) as metrics:
        cleaned_rows = clean(spark.read.parquet(f"{tmp_path}/numbers")).collect()
    assert sorted(n for (n,) in cleaned_rows) == list(range(1_001))
    assert metrics["shuffled"] < 2_000


def test_duplicate_keys_are_counted_after_shuffle(spark, sources, written_plans):
    duplicates_df = find_duplicate_keys(
        spark.read.parquet(f"{sources}/alunos.parquet"), ["id_aluno"]
    )
    assert_repartitioned_before_aggregation(written_plans)
    assert dict(duplicates_df.collect()) == {None: 2} | {
        str(n): 3 if n < 2 else 2 for n in range(50)
    }


def test_removed_duplicates_are_counted_after_shuffle(spark, sources):
    audit_df = QUERIES["dedup_audit"](spark, sources)
    assert_repartitioned_before_aggregation([get_physical_plan(audit_df)])
    assert_same_table(audit_df, run_duckdb_sql(sql_spec("dedup_audit"), sources))


def test_exact_duplicates_are_counted_after_shuffle(spark, sources):
    report_df = QUERIES["check_exact_duplicates"](spark, sources)
    assert_repartitioned_before_aggregation([get_physical_plan(report_df)])
    # Duplicates: 50 students, the all-null row, and the row with weight -0.0 (equal to 0.0).
    assert {
        row.dataset: row.violations for row in report_df.collect() if not row.passed
    } == {"alunos": 52}


def test_duplicate_counts_are_exact_for_skewed_rows_and_keys(
    spark, tmp_path, configure
):
    configure({TASK_BYTES_SETTING: "4000"})
    df = spark.range(100_000).selectExpr(
        "least(id, 1000) AS n", "if(id < 10, id, NULL) AS key"
    )
    df.write.parquet(f"{tmp_path}/numbers")
    report_df = duplicate_checks(
        spark.read.parquet(f"{tmp_path}/numbers"), "numbers", ["key"]
    )
    violations = dict(report_df.select("check_name", "violations").collect())
    assert violations == {
        "exact_duplicates": 100_000 - 1_001,
        "key_duplicates": 100_000 - 11,
    }


def test_audit_sample_is_unchanged_by_repartitioning(spark, sources, configure):
    sample_df = QUERIES["stratified_audit_sample"](spark, sources)
    assert_repartitioned_before_aggregation([get_physical_plan(sample_df)])
    configure({TASK_BYTES_SETTING: str(2**30)})
    assert_same_table(sample_df, QUERIES["stratified_audit_sample"](spark, sources))
