"""Check that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import STATE_TARGETS
from cartilha.plans.full_run import run_events_by_id
from cartilha.plans.silver import SILVER_EVENTS
from cartilha.schema import EVENT_FIELDS, MEASUREMENT
from cartilha.sources.events import EVENTS, keyed_events, read_landed_events
from cartilha.sources.lake import QUARANTINE, SILVER, Lake
from cartilha.sources.tables import SourceTables, stream_table
from cartilha.sql_specs import sql_spec
from cartilha.streaming import alerts, landing, refining, summaries
from cartilha.streaming.queries import stream_dedup_bounded
from cartilha.streaming.sinks import STATE_SETTINGS
from tests.support import (
    append_parquet_file,
    assert_rows,
    assert_same_table,
    run_duckdb_sql,
    utc,
)

START_TIME = utc("2026-11-01T00:00:00")


class IncrementalSource:
    """A streaming file source that appends one file at a time and runs a job after each."""

    def __init__(self, lake: Lake, source_dir: Path, table_name: str = EVENTS):
        self.lake = lake
        self.folder = source_dir
        self.table = table_name
        self.stream = stream_table(lake.spark, str(source_dir), table_name)

    def run(self, batches: list, start_query) -> None:
        """Run the query per batch, simulating a pre-commit crash on the second-to-last run."""
        for batch_number, rows in enumerate(batches, start=1):
            append_parquet_file(self.folder, self.table, rows)
            start_query().awaitTermination()
            if batch_number == len(batches) - 1:
                self._forget_last_commits()

    def _forget_last_commits(self) -> None:
        for commits_dir in Path(self.lake.root).glob("*/*/_checkpoint/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_thirds(table: pa.Table) -> list[pa.Table]:
    batch_size = -(-table.num_rows // 3)
    return [
        table.slice(start, batch_size) for start in range(0, table.num_rows, batch_size)
    ]


def make_shuffled_batches(source_dir: str, table_name: str = EVENTS) -> list[pa.Table]:
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return split_into_thirds(
        table.take(random.Random(0).sample(range(table.num_rows), table.num_rows))
    )


def make_arrival_ordered_batches(source_dir: str) -> list[pa.Table]:
    table = pq.read_table(f"{source_dir}/{EVENTS}.parquet")
    return split_into_thirds(
        table.sort_by([("recebido_em", "ascending"), ("entrega_id", "ascending")])
    )


def make_delivery(hours: float, **fields) -> dict:
    return {
        "entrega_id": int(hours * 100),
        "recebido_em": START_TIME + timedelta(hours=hours),
    } | fields


@pytest.fixture
def feed(lake, tmp_path) -> IncrementalSource:
    return IncrementalSource(lake, tmp_path / "source")


@pytest.fixture
def expected(odd_tables):
    return lambda name: run_duckdb_sql(sql_spec(name), odd_tables)


def test_landing_and_cleaning(spark, feed, lake, odd_tables, expected):
    def land_then_clean():
        landing.land_events(feed.stream, lake).awaitTermination()
        return refining.clean_landed_events(lake)

    feed.run(make_shuffled_batches(odd_tables), land_then_clean)
    assert_same_table(read_landed_events(lake), expected("stream_land_events"))
    assert_same_table(lake.read(SILVER, SILVER_EVENTS), expected("stream_clean_events"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_landing_by_id(feed, lake, odd_tables, expected):
    feed.run(
        make_shuffled_batches(odd_tables),
        lambda: landing.land_events_by_id(feed.stream, lake),
    )
    landed_df = keyed_events(lake).read().select("ingestion_date", *EVENT_FIELDS)
    assert_same_table(landed_df, expected("stream_land_events_keyed"))


def test_validation(spark, feed, lake, odd_tables, expected):
    assessment = Assessment.open(spark, odd_tables)
    states_df = assessment.states()
    feed.run(
        make_shuffled_batches(odd_tables),
        lambda: refining.validate_deliveries(feed.stream, states_df, lake),
    )
    accepted_df = spark.read.parquet(lake.path(SILVER, refining.ACCEPTED_DELIVERIES))
    rejected_df = spark.read.parquet(
        lake.path(QUARANTINE, refining.REJECTED_DELIVERIES)
    )
    combined_df = accepted_df.withColumn("accepted", F.lit(True)).unionByName(
        rejected_df.withColumn("accepted", F.lit(False)), allowMissingColumns=True
    )
    validation_df = combined_df.select("entrega_id", "accepted", "failed_field")
    assert_same_table(validation_df, expected("stream_validate_events"))
    assert_same_table(
        combined_df.select(*feed.stream.columns), assessment.sources[EVENTS]
    )


def test_enrichment(spark, feed, lake, odd_tables, expected):
    assessment = Assessment.open(spark, odd_tables)
    lookups = assessment.states(), assessment.normalized(STATE_TARGETS)
    feed.run(
        make_shuffled_batches(odd_tables),
        lambda: refining.enrich_deliveries(feed.stream, *lookups, lake),
    )
    enriched_df = lake.read(SILVER, refining.ENRICHED_DELIVERIES)
    assert_same_table(enriched_df, expected("stream_events_vs_targets"))


@pytest.mark.parametrize(
    "name",
    ["current_state", "daily_state_summary", "rolling_state_rate", "arrival_monitor"],
)
def test_summaries(feed, lake, odd_tables, expected, name):
    summary = getattr(summaries, name)(feed.stream)
    feed.run(make_shuffled_batches(odd_tables), lambda: summary.start(lake))
    assert_same_table(summary.read(lake), expected(f"stream_{name}"))


def test_municipal_indicator_from_student_stream(
    spark, lake, tmp_path, odd_tables, expected
):
    feed = IncrementalSource(lake, tmp_path / "source", "alunos")
    sources = SourceTables.from_parquet(spark, odd_tables)
    summary = summaries.build_municipal_indicator_summary(feed.stream, sources)
    feed.run(make_shuffled_batches(odd_tables, "alunos"), lambda: summary.start(lake))
    assert_same_table(summary.read(lake), expected("rate_by_municipality"))


def test_below_target_alerts_across_states(feed, lake, medium_tables):
    feed.run(
        make_arrival_ordered_batches(medium_tables),
        lambda: alerts.alert_below_target(feed.stream, lake),
    )
    expected = run_duckdb_sql(sql_spec("stream_below_target_alerts"), medium_tables)
    assert_same_table(alerts.read_alerts(lake), expected)


def test_streak_spans_batches_ignores_redeliveries_and_alerts_once(feed, lake):
    def make_measurement(
        hour: int, event_id: str, rate: float = 10.0, state: str = "AV"
    ) -> dict:
        fields = {"event_type": MEASUREMENT, "ano": 2026, "meta_pactuada": 50.0}
        return make_delivery(
            hour, event_id=event_id, taxa_alfabetizacao=rate, uf_sigla=state, **fields
        )

    batches = [
        [make_measurement(1, "met", 50.0), make_measurement(2, "first")],
        [make_measurement(3, "elsewhere", state="BQ")],
        [
            make_measurement(6, "second"),
            make_measurement(5, "met", 50.0),
            make_measurement(4, "first", state=" av"),
        ],
        [make_measurement(7, "third"), make_measurement(8, "fourth")],
        [make_measurement(9, "fifth"), make_measurement(10, "sixth")],
    ]
    feed.run(batches, lambda: alerts.alert_below_target(feed.stream, lake))
    started_at, alerted_at = (START_TIME + timedelta(hours=hour) for hour in (2, 7))
    assert_rows(alerts.read_alerts(lake), [(700, "AV", 2026, started_at, alerted_at)])


def test_inactivity_gaps_across_states(feed, lake, odd_tables, expected):
    feed.run(
        make_arrival_ordered_batches(odd_tables),
        lambda: alerts.detect_silences(feed.stream, lake),
    )
    assert_same_table(alerts.read_silences(lake), expected("stream_silence_gaps"))


def test_running_stream_ignores_gap_of_exactly_three_hours(feed, lake):
    query = alerts.detect_silences(feed.stream, lake, interval="100 milliseconds")
    try:
        for hours in ([1, 4], [7, 10.25], [10.25]):
            append_parquet_file(
                feed.folder,
                EVENTS,
                [make_delivery(hour, uf_sigla="AV") for hour in hours],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    expected_gap = (
        "AV",
        START_TIME + timedelta(hours=7),
        START_TIME + timedelta(hours=10.25),
        11_700.0,
    )
    assert_rows(alerts.read_silences(lake), [expected_gap])


def test_drops_duplicates_only_within_horizon(feed, lake):
    batches = [
        [
            make_delivery(0, event_id="a", uf_sigla="AV"),
            make_delivery(1),
            make_delivery(2),
        ],
        [make_delivery(47.98, event_id="b")],
        [
            make_delivery(47.99, event_id="a", uf_sigla="av "),
            make_delivery(48.01, event_id="b"),
        ],
        [make_delivery(48.02, event_id="a", uf_sigla="AV")],
    ]
    feed.run(batches, lambda: refining.deduplicate_within_horizon(feed.stream, lake))
    deduplicated_df = lake.spark.read.parquet(
        lake.path(SILVER, refining.DEDUPLICATED_EVENTS)
    )
    assert_rows(deduplicated_df.select("event_id"), [("a",), (None,), ("b",), ("a",)])


def test_bounded_dedup_keeps_all_distinct_events(spark, odd_tables, expected):
    assert_same_table(
        stream_dedup_bounded(spark, odd_tables).distinct(), expected("clean_events")
    )


def test_bounded_dedup_keeps_out_of_order_events(
    spark, feed, lake, odd_tables, expected
):
    feed.run(
        make_shuffled_batches(odd_tables),
        lambda: refining.deduplicate_within_horizon(feed.stream, lake),
    )
    deduplicated_df = spark.read.parquet(
        lake.path(SILVER, refining.DEDUPLICATED_EVENTS)
    )
    assert_same_table(
        deduplicated_df.select(*EVENT_FIELDS).distinct(), expected("clean_events")
    )


@pytest.mark.parametrize("job", [alerts.alert_below_target, alerts.detect_silences])
def test_ordered_stream_fails_before_writing_out_of_order_batch(feed, lake, job):
    below_target = {
        "event_type": MEASUREMENT,
        "ano": 2026,
        "taxa_alfabetizacao": 1.0,
        "meta_pactuada": 9.0,
    }
    batches = [
        [make_delivery(hour, event_id=str(hour), uf_sigla="AV", **below_target)]
        for hour in (30, 20)
    ]
    append_parquet_file(feed.folder, EVENTS, batches[0])
    job(feed.stream, lake).awaitTermination()
    append_parquet_file(feed.folder, EVENTS, batches[1])
    with pytest.raises(StreamingQueryException, match="out of arrival order: AV"):
        job(feed.stream, lake).awaitTermination()
    assert [batch_dir.name for batch_dir in Path(lake.root).glob("gold/*/batch=*")] == [
        "batch=0"
    ]


def test_drops_duplicate_rows_before_state_store(feed, lake):
    append_parquet_file(
        feed.folder,
        EVENTS,
        [make_delivery(1, event_timestamp="2026-11-01T00:00:00Z")] * 30_000,
    )
    query = summaries.daily_state_summary(feed.stream).start(lake)
    query.awaitTermination()
    operators = {op.operatorName: op for op in query.recentProgress[0].stateOperators}
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10


def test_keyed_events_reach_silver_across_batches_and_restarts(feed, lake, odd_tables):
    def run_pipeline_then_land():
        run_events_by_id(lake, feed.stream)
        return landing.land_events_by_id(feed.stream, lake)

    feed.run(make_shuffled_batches(odd_tables), run_pipeline_then_land)
    expected = run_duckdb_sql(sql_spec("keyed_events_to_silver"), odd_tables)
    assert_same_table(lake.read(SILVER, SILVER_EVENTS), expected)


def test_correction_replaces_only_same_day_record_in_silver(feed, lake):
    def make_event(hours: float, event_id: str, year: int, state: str = "AV") -> dict:
        return make_delivery(hours, event_id=event_id, ano=year, uf_sigla=state)

    append_parquet_file(
        feed.folder,
        EVENTS,
        [make_event(1, "a", 1), make_event(2, "b", 1), make_event(3, "c", 1)],
    )
    run_events_by_id(lake, feed.stream)
    append_parquet_file(
        feed.folder,
        EVENTS,
        [make_event(4, "a", 2), make_event(25, "b", 2), make_event(26, "c", 1, " av")],
    )
    report = run_events_by_id(lake, feed.stream)

    silver_df = lake.read(SILVER, SILVER_EVENTS).select("event_id", "ano")
    assert_rows(silver_df, [("a", 2), ("b", 1), ("b", 2), ("c", 1)])
    assert (
        report["duplicates_removed"] == 1
        and report["null_percents"]["event_type"] == 100
    )


def test_landing_by_id_without_delivery_metadata(feed, lake):
    append_parquet_file(
        feed.folder,
        EVENTS,
        [make_delivery(n, event_id=event_id) for n, event_id in enumerate("aab")],
    )
    run_events_by_id(lake, feed.stream.select(*EVENT_FIELDS))
    assert_rows(keyed_events(lake).read().select("event_id"), [("a",), ("b",)])
    assert_rows(lake.read(SILVER, SILVER_EVENTS).select("event_id"), [("a",), ("b",)])
