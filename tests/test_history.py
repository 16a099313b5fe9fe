"""Tests that processing extraction runs incrementally gives the same result as a full load."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from cartilha.history import merging, refresh, versions
from cartilha.history.runs import RUN_COLUMN, Snapshots, compute_daily_volumes
from cartilha.operators.cleaning import clean
from cartilha.operators.small import small_table
from cartilha.plans.extracts import STUDENTS
from cartilha.plans.gold import MUNICIPAL_INDICATOR
from cartilha.schema import STUDENT_COLUMNS, STUDENT_KEY
from cartilha.sources.lake import GOLD
from cartilha.sources.snapshots import write_snapshot
from cartilha.sources.tables import SourceTables
from cartilha.sql_specs import sql_spec
from tests.support import (
    assert_rows,
    assert_same_table,
    run_duckdb_sql,
    make_source_df,
    utc,
)


@pytest.fixture
def runs(spark, odd_tables):
    return SourceTables.from_parquet(spark, odd_tables)["alunos_cargas"]


def test_upsert_is_idempotent_and_order_independent(lake, runs, odd_tables):
    timestamps = sorted(
        micros
        for (micros,) in runs.select(F.unix_micros(RUN_COLUMN)).distinct().collect()
    )
    for batch in (timestamps[3:6], timestamps[5:], timestamps[:4]):
        merging.merge_runs(lake, runs.filter(F.unix_micros(RUN_COLUMN).isin(batch)))
    expected = run_duckdb_sql(sql_spec("student_upsert"), odd_tables)
    assert_same_table(merging.get_current_students_table(lake).read(), expected)
    null_key_df = (
        clean(runs)
        .filter("id_aluno IS NULL OR ano IS NULL")
        .select(*STUDENT_COLUMNS, RUN_COLUMN)
    )
    assert_same_table(merging.read_quarantined_students(lake), null_key_df)


def test_scd2_history_reconstructs_each_snapshot(runs):
    snapshots = Snapshots.from_runs(runs)
    history_df = versions.build_scd2_history(snapshots)
    for day in snapshots.days:
        snapshot_df = snapshots.rows.filter(F.col("ingestion_date") == day).drop(
            "ingestion_date"
        )
        cleaned_df = clean(snapshot_df).dropna(subset=STUDENT_KEY)
        assert_same_table(versions.get_students_as_of(history_df, day), cleaned_df)


def test_scd2_history_handles_gaps_across_many_snapshots(spark):
    days = [
        (date(2026, 1, 1) + timedelta(days=offset)).isoformat() for offset in range(150)
    ]
    active_days = [*days[:63], *days[64:130], days[149]]
    schema = "id_aluno string, ano long, ingestion_date string"
    df = small_table(spark, [("a", 2026, day) for day in active_days], schema)
    periods = [(days[0], days[63]), (days[64], days[130]), (days[149], None)]
    assert_rows(
        versions.build_scd2_history(Snapshots(df, days)),
        [("a", 2026, *p) for p in periods],
    )


def test_volume_drop_of_exactly_twenty_percent_does_not_alert(spark):
    run_sizes = {"01T10": 10, "02T01": 3, "02T23": 8, "09T10": 6}
    rows = [
        {RUN_COLUMN: utc(f"2026-09-{day_hour}:00:00")}
        for day_hour, size in run_sizes.items()
        for _ in range(size)
    ]
    assert_rows(
        compute_daily_volumes(make_source_df(spark, "alunos_cargas", rows)),
        [
            ("2026-09-01", 1, 10, 0, None, None, False),
            ("2026-09-02", 2, 8, 3, 10, -20.0, False),
            ("2026-09-09", 1, 6, 0, 8, -25.0, True),
        ],
    )


def test_change_log_handles_new_repeated_late_and_empty_snapshots(spark, lake):
    def ingest_and_refresh(day: str, **labels: str) -> list[str]:
        rows = [
            {"id_municipio": code, "alfabetizado": label}
            for code, label in labels.items()
        ]
        write_snapshot(
            lake, STUDENTS, make_source_df(spark, "alunos", rows), f"2026-09-{day}"
        )
        return refresh.refresh_from_bronze(lake)

    def assert_change_log(*entries: str) -> None:
        entry_expr = "right(ingestion_date, 2) || ' ' || change_type || ' ' || right(id_municipio, 1)"
        assert_rows(
            refresh.read_change_log(lake).selectExpr(entry_expr),
            [(entry,) for entry in entries],
        )

    ingest_and_refresh("01", a="Sim", b="Sim")
    ingest_and_refresh("03", a="Não")
    assert refresh.refresh_from_bronze(lake) == []
    assert_change_log("01 insert a", "01 insert b", "03 update a", "03 delete b")

    ingest_and_refresh("02", a="Não")
    assert_change_log("01 insert a", "01 insert b", "02 update a", "02 delete b")
    assert_rows(lake.read(GOLD, MUNICIPAL_INDICATOR), [("000000a", None, 0.0, 0)])

    assert ingest_and_refresh("04") == ["2026-09-04"]
    assert_change_log(
        "01 insert a", "01 insert b", "02 update a", "02 delete b", "04 delete a"
    )
    assert lake.read(GOLD, MUNICIPAL_INDICATOR).isEmpty()


def test_refresh_reprocesses_snapshot_overwritten_before_next_day(spark, lake):
    def write_student_snapshot(day: str, label: str) -> None:
        df = make_source_df(spark, "alunos", [{"alfabetizado": label}])
        write_snapshot(lake, STUDENTS, df, day)

    write_student_snapshot("2026-09-01", "Sim")
    refresh.refresh_from_bronze(lake)
    write_student_snapshot("2026-09-01", "Não")
    write_student_snapshot("2026-09-02", "Não")
    assert refresh.refresh_from_bronze(lake) == ["2026-09-01", "2026-09-02"]
    expected_entry = ("2026-09-01", None, None, "insert", 0.0, 0, None, None)
    assert_rows(refresh.read_change_log(lake), [expected_entry])
