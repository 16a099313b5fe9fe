"""Tests for ingesting single-event JSON files. The malformed payloads are synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from cartilha.operators.small import small_table
from cartilha.plans.compaction import (
    COMPACTED_EVENTS,
    UNREADABLE_FILES,
    compact_event_files,
    uncompacted_files,
)
from cartilha.plans.silver import SILVER_EVENTS, run_silver_events
from cartilha.sources import events
from cartilha.sources.lake import BRONZE, QUARANTINE, SILVER, Lake
from cartilha.sources.tables import stream_table
from cartilha.streaming.landing import land_events, land_events_by_id
from cartilha.streaming.refining import clean_landed_events
from tests.support import append_parquet_file, assert_rows, assert_same_table, utc

EVENT_FILE_SCHEMA = "caminho string, conteudo string"

VALID_JSON_CASES = {
    '{\n  "event_id": "é",\n  "ano": 2024,\n  "meta_pactuada": 61.62\n}\n': (
        "é",
        2024,
        61.62,
    ),
    '{"meta_pactuada": 50, "extra": {"ano": "x"}, "event_id": null}': (
        None,
        None,
        50.0,
    ),
    '{"ano": "first", "ano": 2025, "meta_pactuada": 1e2}': (None, 2025, 100.0),
    '{"ANO": "another field"}': (None, None, None),
    "{}": (None, None, None),
}
MALFORMED_JSON_CASES = [
    "",
    " ",
    "null",
    "7",
    '{"event_id": "cut off',
    '{"event_id": "a"} trailing',
    '{"event_id": "a"}{"event_id": "b"}',
    '{"event_id": "a"},{"event_id": "b"}',
    '{"event_id": "a"}]}',
    '{"event_id":"a"}],"x":[1',
    '{"event_id":"a"}],"values":[{"event_id":"b"}',
    '{"event_id":"a"}],"values":[{},{"event_id":"b"}',
    '{"event_id":"a"},{}]}',
    '[{"event_id": "a"}]',
    '{"event_id": "a",}',
    "{'event_id': 'a'}",
    '{"event_id": 7}',
    '{"event_id": true}',
    '{"event_id": ["a"]}',
    '{"event_id": {"a": 1, "a": 2}}',
    '{"ano": "2024"}',
    '{"ano": 2024.0}',
    '{"ano": 99999999999999999999}',
    '{"ano": 2024, "ano": "last"}',
    '{"meta_pactuada": "NaN"}',
    '{"meta_pactuada": NaN}',
]


def write_event_file(lake, path: str, content: dict | str) -> None:
    file_path = Path(events.landing_folder(lake), f"ingestion_date={path}")
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=2)
    )


def test_event_file_must_contain_single_object_matching_schema(spark):
    rows = [
        ("ingestion_date=d/evento_1.json", payload)
        for payload in [*VALID_JSON_CASES, *MALFORMED_JSON_CASES]
    ]
    parsed_df = events.parse_event_files(small_table(spark, rows, EVENT_FILE_SCHEMA))
    assert_rows(
        parsed_df.select("conteudo", "status", "event_id", "ano", "meta_pactuada"),
        [(payload, "ok", *values) for payload, values in VALID_JSON_CASES.items()]
        + [
            (payload, "unreadable", None, None, None)
            for payload in MALFORMED_JSON_CASES
        ],
    )


def test_ignores_paths_not_matching_event_file_pattern(spark):
    dates_by_path = {
        "ingestion_date=2026-09-01/evento_.json": "2026-09-01",
        "ingestion_date=/evento_a.json": "",
        "ingestion_date=2026-09-01/evento_a.json.tmp": None,
        "ingestion_date=2026-09-01/evento_a.json\n": None,
        "ingestion_date=2026-09-01/Evento_a.json": None,
        "ingestion_date=2026-09-01/old/evento_a.json": None,
        "old/ingestion_date=2026-09-01/evento_a.json": None,
    }
    parsed_df = events.parse_event_files(
        small_table(spark, [(p, "{}") for p in dates_by_path], EVENT_FILE_SCHEMA)
    )
    expected = [
        (path, "ignored" if day is None else "ok", day)
        for path, day in dates_by_path.items()
    ]
    assert_rows(parsed_df.select("caminho", "status", "ingestion_date"), expected)


def test_builds_silver_events_from_landing_folder(lake):
    write_event_file(
        lake,
        "2026-09-01/evento_a.json",
        {"event_id": "a", "uf_sigla": "SP", "ano": 2024},
    )
    write_event_file(
        lake,
        "2026-09-02/evento_a.json",
        {"event_id": "a", "uf_sigla": " sp", "ano": 2024},
    )
    write_event_file(
        lake, "2026-09-02/evento_a 2+%.json", {"event_id": "a", "uf_sigla": "SP"}
    )
    write_event_file(lake, "2026-09-02/evento_empty.json", "")
    write_event_file(lake, "2026-09-02/evento_cut.json", "{")
    write_event_file(lake, "2026-09-02/rascunho_b.json", {"event_id": "b"})

    report = run_silver_events(lake)
    silver_df = lake.read(SILVER, SILVER_EVENTS).select("event_id", "uf_sigla", "ano")
    assert_rows(silver_df, [("a", "SP", 2024), ("a", "SP", None)])
    assert (report["duplicates_removed"], report["unreadable_files"]) == (1, 2)
    assert (
        report["null_percents"]["ano"] == 50.0
        and "event_id" not in report["null_percents"]
    )


def test_no_table_is_written_without_events(lake):
    assert run_silver_events(lake)["rows"] == 0
    assert clean_landed_events(lake) is None
    write_event_file(lake, "2026-09-01/evento_empty.json", "")
    assert run_silver_events(lake)["unreadable_files"] == 1
    assert not Path(lake.path(SILVER, SILVER_EVENTS)).exists()


def test_reads_event_files_and_landed_records_from_same_folder(spark, lake, tmp_path):
    arrival = {"recebido_em": utc("2026-09-01T10:00:00")}
    append_parquet_file(
        tmp_path,
        events.EVENTS,
        [arrival | {"event_id": name} for name in ("both", "landed")],
    )
    write_event_file(lake, "2026-09-01/evento_both.json", {"event_id": "both"})
    write_event_file(lake, "2026-09-01/evento_filed.json", {"event_id": "filed"})
    land_events(
        stream_table(spark, str(tmp_path), events.EVENTS), lake
    ).awaitTermination()
    batch_lake = Lake(spark, str(shutil.copytree(lake.root, tmp_path / "twin")))

    clean_landed_events(lake, with_event_files=True).awaitTermination()
    stream_output = lake.read(SILVER, SILVER_EVENTS).toArrow()
    assert sorted(stream_output["event_id"].to_pylist()) == ["both", "filed", "landed"]
    run_silver_events(batch_lake)
    assert_same_table(batch_lake.read(SILVER, SILVER_EVENTS), stream_output)

    with pytest.raises(ValueError, match="kept by a stream"):
        run_silver_events(lake)
    clean_landed_events(lake, with_event_files=True).awaitTermination()
    assert_same_table(lake.read(SILVER, SILVER_EVENTS), stream_output)


def test_events_landed_by_id_are_loaded_into_silver(spark, lake, tmp_path):
    arrivals = [(2024, "2026-09-01T10:00:00"), (2025, "2026-09-01T11:00:00")]
    rows = [
        {"event_id": "a", "ano": year, "recebido_em": utc(timestamp)}
        for year, timestamp in arrivals
    ]
    append_parquet_file(tmp_path, events.EVENTS, rows)
    land_events_by_id(
        stream_table(spark, str(tmp_path), events.EVENTS), lake
    ).awaitTermination()
    run_silver_events(lake)
    assert_rows(
        lake.read(SILVER, SILVER_EVENTS).select("event_id", "ano"), [("a", 2025)]
    )


def test_compacted_file_is_reprocessed_only_if_changed(lake):
    for name in "ab":
        write_event_file(lake, f"d/evento_{name}.json", {"event_id": name})
    compact_event_files(lake)
    write_event_file(lake, "d/evento_b.json", {"event_id": "changed"})
    assert_rows(
        uncompacted_files(lake).select("caminho"), [("ingestion_date=d/evento_b.json",)]
    )
    run_silver_events(lake)
    assert_rows(
        lake.read(SILVER, SILVER_EVENTS).select("event_id"), [("a",), ("changed",)]
    )


def test_compaction_tracks_every_file_and_can_be_rerun(spark, lake):
    for name in "abc":
        write_event_file(lake, f"2026-09-01/evento_{name}.json", {"event_id": name})
    write_event_file(lake, "2026-09-02/evento_d.json", '{"event_id": "d')
    write_event_file(lake, "2026-09-02/notes.txt", "no event")
    quarantine_path = lake.path(QUARANTINE, UNREADABLE_FILES)
    unchanged_rows = [
        *[("ok", "2026-09-01", name) for name in "abc"],
        ("ignored", None, None),
    ]

    def run_compaction():
        return compact_event_files(lake).select("status", "ingestion_date", "event_id")

    assert_rows(run_compaction(), [*unchanged_rows, ("unreadable", "2026-09-02", None)])
    assert_rows(
        spark.read.parquet(quarantine_path).select("conteudo"), [('{"event_id": "d',)]
    )

    write_event_file(lake, "2026-09-02/evento_d.json", {"event_id": "d"})
    assert_rows(run_compaction(), [*unchanged_rows, ("ok", "2026-09-02", "d")])
    assert spark.read.parquet(quarantine_path).isEmpty()
    assert len(list(Path(lake.path(BRONZE, COMPACTED_EVENTS)).glob("*/*.parquet"))) == 2


def test_compacted_events_are_retained_when_source_files_are_missing(spark, lake):
    payloads = {"a": '{"event_id": "a"}', "b": '{"event_id": "b"}', "c": "{"}
    rows = [
        (f"ingestion_date=d/evento_{name}.json", payload)
        for name, payload in payloads.items()
    ]
    manifest = compact_event_files(
        lake, small_table(spark, rows, EVENT_FILE_SCHEMA)
    ).toArrow()
    write_event_file(lake, "d/evento_b.json", payloads["b"])
    assert_same_table(compact_event_files(lake), manifest)
    assert run_silver_events(lake)["duplicates_removed"] == 0
    assert_rows(lake.read(SILVER, SILVER_EVENTS).select("event_id"), [("a",), ("b",)])


def test_stream_does_not_parse_event_files_as_json_lines(lake):
    write_event_file(lake, "2026-09-01/evento_a.json", {"event_id": "a"})
    assert clean_landed_events(lake) is None
    clean_landed_events(lake, with_event_files=True).awaitTermination()
    assert_rows(lake.read(SILVER, SILVER_EVENTS).select("event_id"), [("a",)])
