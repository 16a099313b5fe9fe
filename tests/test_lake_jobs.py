"""End-to-end tests for the Bronze-to-Gold pipeline, run through the CLI."""

import json
import re
from pathlib import Path

import pytest

from cartilha.catalog import QUERIES
from cartilha.cli import main
from cartilha.operators.small import small_table
from cartilha.plans import gold
from cartilha.plans.extracts import NATIONAL_TARGETS
from cartilha.plans.full_run import inventory, run_lake
from cartilha.plans.silver import SILVER_STUDENTS, run_silver
from cartilha.plans.validation import ACCEPTED_STUDENTS
from cartilha.quality.checks import checks_with_verdicts
from cartilha.quality.students import CRITICAL_COLUMNS
from cartilha.schema import STUDENT_KEY
from cartilha.sources.lake import GOLD, QUARANTINE, SILVER, Lake, MissingTableError
from cartilha.sources.snapshots import write_snapshot
from cartilha.sql_specs import sql_spec
from cartilha.streaming.refining import clean_landed_events
from tests.support import (
    assert_rows,
    assert_same_table,
    get_physical_plan,
    collect_rows,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def root(spark, small_tables, tmp_path_factory) -> Path:
    """Run the full pipeline once and return the lake's root directory."""
    lake_dir = tmp_path_factory.mktemp("full")
    main(
        [
            "run",
            "--day",
            "2026-12-01",
            "--sources",
            small_tables,
            "--lake",
            lake_dir.as_uri(),
        ]
    )
    return lake_dir


class TestFullLake:
    @pytest.fixture
    def command(self, small_tables, root):
        return lambda *args: main(
            [*args, "--sources", small_tables, "--lake", root.as_uri()]
        )

    @pytest.fixture
    def lake(self, spark, root) -> Lake:
        return Lake(spark, root.as_uri())

    @pytest.fixture
    def expected(self, small_tables):
        return lambda name: run_duckdb_sql(sql_spec(name), small_tables)

    def test_silver_report_matches_audit_queries(self, lake, root, expected):
        report = json.loads((root / "reports/silver.json").read_text())[SILVER_STUDENTS]
        dedup_counts = {
            entity: counts
            for entity, _, *counts in collect_rows(expected("dedup_audit"))
        }
        profile = collect_rows(expected("null_profile"))
        null_percents = {
            column: pct for entity, column, pct in profile if entity == "dados_alunos"
        }
        assert [report["rows"], report["duplicates_removed"]] == dedup_counts[
            "dados_alunos"
        ]
        assert report["null_percents"] == null_percents
        assert [(report["unmatched_rows"],)] == collect_rows(
            expected("unmatched_count")
        )

    def test_rerun_recovers_from_interrupted_write(self, lake, root, command, expected):
        (root / "silver" / SILVER_STUDENTS / "_temporary").mkdir()
        with pytest.raises(SystemExit, match="unfinished"):
            command("run", "--stage", "gold")
        command("run", "--day", "2026-12-01")
        assert_same_table(inventory(lake), expected("lake_full_run"))

    def test_quarantine_job_accepts_only_rows_passing_all_checks(self, lake, command):
        command("job", "quarantine")
        accepted_df = lake.read(SILVER, ACCEPTED_STUDENTS)
        combined_df = accepted_df.unionByName(
            lake.read(QUARANTINE, SILVER_STUDENTS).drop("reason")
        )
        assert_same_table(combined_df, lake.read(SILVER, SILVER_STUDENTS))
        report_df = checks_with_verdicts(
            accepted_df, "accepted", STUDENT_KEY, CRITICAL_COLUMNS
        )
        assert report_df.filter("NOT passed").isEmpty()

    def test_query_reads_from_lake(self, spark, lake, command, expected, tmp_path):
        command("query", "target_gap", "--output", str(tmp_path / "gaps"))
        assert_same_table(
            spark.read.parquet(str(tmp_path / "gaps")), expected("target_gap")
        )

    def test_silver_scan_prunes_columns_and_pushes_down_filters(
        self, spark, small_tables, lake, configure
    ):
        configure({"spark.sql.maxMetadataStringLength": "1000"})
        plan = get_physical_plan(QUERIES["cut_score_audit"](spark, small_tables, lake))
        (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
        expected_columns = ["ano", "id_municipio", "alfabetizado", "proficiencia"]
        assert re.findall(r"(\w+):", read_schema) == expected_columns
        assert "LessThan(proficiencia,Infinity)" in plan and plan.count("Exchange") == 1

    def test_stream_rejects_table_written_by_batch_job(self, lake):
        with pytest.raises(ValueError, match="batch job"):
            clean_landed_events(lake)

    def test_refresh_and_history_jobs_process_bronze_snapshots(
        self, lake, command, expected
    ):
        command("job", "refresh-indicator")
        indicator_df = lake.read(GOLD, gold.MUNICIPAL_INDICATOR)
        assert_same_table(indicator_df, expected("rate_by_municipality"))
        command("job", "student-history")
        valid_key_df = lake.read(SILVER, SILVER_STUDENTS).dropna(subset=STUDENT_KEY)
        assert lake.read(SILVER, "historico_alunos").count() == valid_key_df.count()


def test_silver_writes_nothing_if_entity_has_no_snapshot(spark, lake):
    write_snapshot(lake, NATIONAL_TARGETS, spark.range(1))
    with pytest.raises(MissingTableError, match="no snapshot"):
        run_silver(lake)
    assert not Path(lake.root, SILVER).exists()


def test_gold_requires_targets_snapshot(lake):
    with pytest.raises(MissingTableError, match="meta_alfabetizacao_municipio"):
        gold.run_gold(lake)


def test_rejects_unknown_stage(lake):
    with pytest.raises(ValueError, match="platinum"):
        run_lake(lake, stages=["platinum"])


def test_invalid_cli_arguments_exit_with_concise_errors(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="no folder"):
        main(["run", "--sources", str(tmp_path / "nowhere"), "--lake", str(tmp_path)])
    with pytest.raises(SystemExit):
        main(["query", "target_gaps", "--sources", str(tmp_path)])
    assert "the nearest are target_gap," in capsys.readouterr().err


def test_every_query_is_listed_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(QUERIES)


class TestIndicators:
    @pytest.fixture
    def counts(self, spark):
        rows = [
            ("m1", 2024, "a", "Sim"),
            ("m2", 2024, "b", "sim"),
            ("m2", 2024, "b", "Não"),
            ("m2", 2024, None, None),
            (None, None, "c", "Sim"),
        ]
        schema = "id_municipio string, ano long, id_aluno string, alfabetizado string"
        return gold.literacy_counts(small_table(spark, rows, schema))

    def test_national_rate_is_weighted_by_student_rows(self, counts):
        rates_df = gold.sort_by_year(gold.yearly_rates(counts))
        assert collect_rows(rates_df) == [(2024, 25.0), (None, 100.0)]

    def test_join_returns_one_row_per_distinct_target_set(self, spark, counts):
        rows = [
            ("m1", 2024, "Municipal", 60.0),
            ("m1", 2024, "Estadual", 60.0),
            (None, None, "Municipal", 60.0),
            (None, None, "Estadual", 70.0),
            ("m9", 2024, "Municipal", 80.0),
        ]
        schema = (
            "id_municipio string, ano long, rede string, meta_alfabetizacao_2040 double"
        )
        targets_df = small_table(spark, rows, schema)
        joined_df = gold.join_targets(gold.municipal_indicator(counts), targets_df)
        expected = [
            ("m1", 2024, 100.0, 1, 60.0),
            ("m2", 2024, 0.0, 2, None),
            (None, None, 100.0, 1, 60.0),
            (None, None, 100.0, 1, 70.0),
        ]
        assert_rows(joined_df, expected)
