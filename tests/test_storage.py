"""Tests for snapshots, upserts, source tables and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.catalog import QUERIES
from cartilha.cli import main
from cartilha.operators.small import small_table
from cartilha.plans.extracts import NATIONAL_TARGETS, extract
from cartilha.sources import scratch, upserts
from cartilha.sources.lake import BRONZE, SILVER, MissingTableError
from cartilha.sources.snapshots import (
    BATCH_SOURCE,
    read_snapshot,
    snapshot_days,
    write_snapshot,
    write_snapshots,
)
from cartilha.sources.tables import MissingColumnError, SourceTables
from tests.support import (
    make_arrow_table,
    assert_rows,
    assert_same_table,
    rows_moved,
    write_source_tables,
)


class TestSnapshots:
    def test_rerun_overwrites_only_its_date_partition(self, spark, lake):
        write_snapshot(lake, "e", spark.range(5), "2026-01-10")
        assert write_snapshot(lake, "e", spark.range(2), "2026-01-10") == 2
        write_snapshot(lake, "e", spark.range(3), "2026-01-09")

        assert snapshot_days(lake, "e") == ["2026-01-09", "2026-01-10"]
        assert read_snapshot(lake, "e", "2026-01-09").count() == 3
        latest_df = read_snapshot(lake, "e")
        assert_rows(
            latest_df,
            [(0, "2026-01-10", BATCH_SOURCE), (1, "2026-01-10", BATCH_SOURCE)],
        )
        assert all(
            "/bronze/e/ingestion_date=2026-01-10/" in uri
            for uri in latest_df.inputFiles()
        )

    def test_empty_snapshot_supersedes_previous_snapshot(self, spark, lake):
        write_snapshot(lake, "e", spark.range(3), "2026-01-09")
        assert write_snapshot(lake, "e", spark.range(0), "2026-01-10") == 0
        assert read_snapshot(lake, "e").columns == ["id", "_ingestion_date", "_source"]
        assert read_snapshot(lake, "e").isEmpty()

    def test_read_raises_on_missing_snapshot(self, lake):
        with pytest.raises(MissingTableError, match="no snapshot"):
            read_snapshot(lake, "e")

    def test_read_raises_after_failed_write(self, spark, lake):
        write_snapshot(lake, "e", spark.range(3), "2026-01-09")
        fail_last_task = F.when(F.col("id") > 2, F.raise_error("lost")).otherwise(1)
        failing_df = spark.range(0, 4, 1, 4).select(fail_last_task)
        with pytest.raises(Exception, match="lost"):
            write_snapshot(lake, "e", failing_df.toDF("id"), "2026-01-10")
        with pytest.raises(MissingTableError, match="unfinished"):
            read_snapshot(lake, "e")

    def test_read_raises_on_partially_committed_table(self, spark, lake):
        lake.replace(SILVER, "t", spark.range(3))
        Path(lake.path(SILVER, "t"), "_temporary").mkdir()
        with pytest.raises(MissingTableError):
            lake.read(SILVER, "t")

    def test_failed_rerun_preserves_existing_snapshot(self, spark, lake):
        write_snapshot(lake, "e", spark.range(3), "2026-01-10")
        failing_df = spark.range(4).select(
            F.when(F.col("id") > 2, F.raise_error("lost")).otherwise(1)
        )
        with pytest.raises(Exception, match="lost"):
            write_snapshot(lake, "e", failing_df.toDF("id"), "2026-01-10")
        assert read_snapshot(lake, "e").count() == 3
        assert not list(Path(lake.root).glob("bronze/e/_staging/*/scratch-*"))

    def test_new_snapshot_is_readable_after_crash_during_publish(
        self, spark, lake, monkeypatch
    ):
        def write_partial_and_crash(df, path):
            df.limit(1).write.mode("overwrite").parquet(path)
            raise KeyboardInterrupt

        write_snapshot(lake, "e", spark.range(3), "2026-01-10")
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr("cartilha.sources.lake._overwrite", write_partial_and_crash)
            write_snapshot(lake, "e", spark.range(5), "2026-01-10")
        assert read_snapshot(lake, "e").count() == 5
        write_snapshot(lake, "e", spark.range(7), "2026-01-10")
        assert spark.read.parquet(lake.path(BRONZE, "e")).count() == 7
        assert not any(
            "_staging" in uri for uri in read_snapshot(lake, "e").inputFiles()
        )

    @pytest.mark.parametrize("lost", [["part-00001*"], ["part-00001*", "_SUCCESS"]])
    def test_read_raises_on_missing_files(self, spark, lake, lost):
        lake.replace(SILVER, "t", spark.range(0, 100, 1, 4))
        for pattern in lost:
            next(Path(lake.path(SILVER, "t")).glob(pattern)).unlink()
        with pytest.raises(MissingTableError):
            lake.read(SILVER, "t")

    def test_multi_day_write_overwrites_only_affected_partitions(self, spark, lake):
        for rows in (
            [(1, "01"), (2, "02"), (3, "02")],
            [(4, "02"), (5, "03")],
            [(5, "03")],
        ):
            write_snapshots(
                lake, "e", small_table(spark, rows, "id long, ingestion_date string")
            )
        snapshots_df = read_snapshot(lake, "e", *snapshot_days(lake, "e"))
        assert_rows(
            snapshots_df.select("id", "_ingestion_date"),
            [(1, "01"), (4, "02"), (5, "03")],
        )

    def test_reads_snapshot_written_by_external_tool(self, lake):
        partition_dir = Path(lake.root, "bronze/e/ingestion_date=2026-01-09")
        partition_dir.mkdir(parents=True)
        pq.write_table(pa.table({"id": [7]}), partition_dir / "e.parquet")
        assert_rows(read_snapshot(lake, "e"), [(7,)])


class TestUpserts:
    COLUMNS = "key string, ano long, value long"

    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = StructType.fromDDL(self.COLUMNS)
        table = upserts.KeyedTable(
            spark, str(tmp_path / "t"), schema, ["key", "ano"], "ano"
        )
        initial_rows = [
            ("a", 1, 1),
            ("b", 1, 2),
            (None, None, 3),
            ("c", None, 4),
            ("a", 2, 5),
        ]
        table.upsert(small_table(spark, initial_rows, self.COLUMNS))
        return table

    def test_rewrites_only_affected_partitions(self, spark, table):
        unaffected_files = sorted(Path(table.path, "ano=2").iterdir())
        changes = [("a", 1, None), (None, None, 9), ("d", 3, 6)]
        table.upsert(small_table(spark, changes, self.COLUMNS))
        assert_rows(table.read(), [*changes, ("b", 1, 2), ("c", None, 4), ("a", 2, 5)])
        assert sorted(Path(table.path, "ano=2").iterdir()) == unaffected_files

    @pytest.mark.parametrize("file_format", ["parquet", "json"])
    def test_appends_changes_until_compaction_threshold(
        self, spark, tmp_path, file_format
    ):
        def make_df(num_keys: int, value: int):
            return small_table(
                spark, [(str(key), 1, value) for key in range(num_keys)], self.COLUMNS
            )

        table_args = StructType.fromDDL(self.COLUMNS), ["key"], "ano", file_format
        table = upserts.KeyedTable(
            spark, str(tmp_path / "t"), *table_args, [F.desc("value")], 0.25
        )
        table.upsert(make_df(100, 5))
        with rows_moved(spark) as metrics:
            table.upsert(make_df(1, 9))
        assert metrics["stored"] == 1 and metrics["read"] < 100
        table.upsert(make_df(2, 1))
        assert_rows(table.read().groupBy("value").count(), [(9, 1), (5, 99)])

        table.upsert(make_df(30, 7))
        on_disk_df = spark.read.format(file_format).load(table.path)
        assert_rows(on_disk_df.groupBy("value").count(), [(9, 1), (7, 29), (5, 70)])
        assert not list(Path(table.path).glob("_merge/scratch-*"))

    def test_retry_recovers_from_crash_during_partition_overwrite(
        self, spark, table, monkeypatch
    ):
        def truncate_partition_and_crash(df, path, *_):
            df.drop("ano").limit(0).write.mode("overwrite").parquet(f"{path}/ano=1")
            raise KeyboardInterrupt

        changes_df = small_table(spark, [("a", 1, 7)], self.COLUMNS)
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(upserts, "replace_partitions", truncate_partition_and_crash)
            table.upsert(changes_df)
        with pytest.raises(MissingTableError):
            table.read()
        table.upsert(changes_df)
        assert_rows(table.read().filter("ano = 1"), [("a", 1, 7), ("b", 1, 2)])


class TestSourceTables:
    def test_catalog_and_parquet_extracts_match(self, spark, small_tables):
        parquet_tables = SourceTables.from_parquet(spark, small_tables)
        parquet_tables[NATIONAL_TARGETS].createOrReplaceGlobalTempView(NATIONAL_TARGETS)
        catalog_tables = SourceTables.from_catalog(spark, "global_temp")
        assert_same_table(
            extract(catalog_tables, NATIONAL_TARGETS),
            extract(parquet_tables, NATIONAL_TARGETS),
        )

    def test_cli_query_reads_from_catalog(self, spark, small_tables, tmp_path):
        parquet_tables = SourceTables.from_parquet(spark, small_tables)
        output = str(tmp_path / "result")
        parquet_tables[NATIONAL_TARGETS].createOrReplaceGlobalTempView(NATIONAL_TARGETS)
        main(
            [
                "query",
                "extract_national_targets",
                "--database",
                "global_temp",
                "--output",
                output,
            ]
        )
        assert_same_table(
            spark.read.parquet(output), extract(parquet_tables, NATIONAL_TARGETS)
        )

    @pytest.mark.parametrize("query", ["rate_by_year", "stream_rate_by_municipality"])
    def test_missing_column_raises_instead_of_reading_nulls(
        self, spark, tmp_path, query
    ):
        renamed = make_arrow_table("alunos", [{"ano": 2024}]).rename_columns(
            {"alfabetizado": "other"}
        )
        with pytest.raises(
            MissingColumnError, match="alunos has no column alfabetizado"
        ):
            QUERIES[query](spark, write_source_tables(tmp_path, alunos=renamed))


class TestScratch:
    def test_materialize_writes_to_session_checkpoint_dir(self, spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
        (parent_dir,) = {uri.rpartition("/scratch-")[0] for uri in files}
        assert parent_dir.endswith(
            scratch.checkpoint_folder(spark).removeprefix("file:")
        )

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_explicit_checkpoint_dir(self, master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
