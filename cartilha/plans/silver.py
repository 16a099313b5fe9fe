"""Silver layer: clean the latest snapshot of each entity and all landed events."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartilha.operators.cleaning import clean
from cartilha.operators.combining import run_concurrently, union_all
from cartilha.plans.compaction import compacted_events, uncompacted_files
from cartilha.plans.extracts import ENTITIES, MUNICIPAL_RESULTS, STUDENTS
from cartilha.quality.checks import orphan_count
from cartilha.quality.profiles import null_percents
from cartilha.schema import EVENT_FIELDS
from cartilha.sources import events, storage
from cartilha.sources.lake import SILVER, Lake, replace_table
from cartilha.sources.scratch import materialize
from cartilha.sources.snapshots import read_snapshot

log = logging.getLogger(__name__)

SILVER_STUDENTS = "alfabetizacao_integrado"
SILVER_EVENTS = "streaming_eventos_silver"
SILVER_TABLES = {entity: entity for entity in ENTITIES} | {STUDENTS: SILVER_STUDENTS}


def run_silver(lake: Lake, event_files: DataFrame | None = None) -> dict[str, dict]:
    """Overwrite the Silver tables. Raises MissingTableError if an entity has no snapshot.

    Saves and returns a report with each table's `rows`, `duplicates_removed` and `null_percents`.
    For the student table, `unmatched_rows` counts rows whose municipality has no published
    results; these rows are retained. See `run_silver_events` for `event_files`. The event table
    is skipped if it is managed by a streaming query.
    """
    spark = lake.spark
    # Open all snapshots first so that a missing one fails the job before anything is written.
    bronze = run_concurrently(
        spark, {name: partial(read_snapshot, lake, name) for name in ENTITIES}
    )
    jobs = {
        name: partial(write_cleaned, lake, name, bronze[entity])
        for entity, name in SILVER_TABLES.items()
    }
    if not is_managed_by_stream(lake):
        jobs[SILVER_EVENTS] = partial(run_silver_events, lake, event_files)
    report = run_concurrently(spark, jobs)

    report[SILVER_STUDENTS]["unmatched_rows"] = _count_unmatched_students(lake)
    lake.save_report("silver", report)
    return report


def run_silver_events(lake: Lake, event_files: DataFrame | None = None) -> dict:
    """Overwrite the Silver event table with cleaned, deduplicated events from all arrival dates.

    Combines the output of both landing streams with single-event files, compacted or not. The
    files are read from `event_files` if provided, otherwise from the landing directory. Unreadable
    files are counted and skipped. The table is not written if there are no events.
    Raises ValueError if the table is managed by a streaming query.
    """
    if is_managed_by_stream(lake):
        raise ValueError(
            f"{SILVER_EVENTS} is kept by a stream, whose checkpoint this would erase."
        )
    files = uncompacted_files(lake) if event_files is None else event_files
    observation = Observation()
    is_unreadable = F.col("status") == events.UNREADABLE
    parsed = events.parse_event_files(files).select("caminho", "status", *EVENT_FIELDS)
    parsed = materialize(
        parsed.observe(observation, F.count_if(is_unreadable).alias("unreadable"))
    )
    event_sources = [
        events.readable_events(parsed),
        compacted_events(lake).read().join(parsed, "caminho", "left_anti"),
        events.read_landed_events(lake),
        events.keyed_events(lake).read(),
    ]
    all_events = union_all(source.select(*EVENT_FIELDS) for source in event_sources)

    event_count = all_events.count()
    unreadable_count = observation.get["unreadable"]
    report = {"rows": 0, "duplicates_removed": 0, "null_percents": {}}
    if event_count:
        report = write_cleaned(lake, SILVER_EVENTS, all_events, event_count)
    report["unreadable_files"] = unreadable_count
    log.info("Silver %s: %d unreadable files", SILVER_EVENTS, unreadable_count)
    lake.save_report("silver_events", report)
    return report


def is_managed_by_stream(lake: Lake) -> bool:
    """Return whether the cleaning stream, not the batch job, manages the Silver event table."""
    return storage.exists(lake.spark, f"{lake.path(SILVER, SILVER_EVENTS)}/_checkpoint")


def write_cleaned(
    lake: Lake, name: str, table: DataFrame, rows_before: int | None = None
) -> dict:
    """Clean a table and write it to Silver, collecting profile metrics during the write."""
    cleaned = clean(table)
    metrics = replace_table(
        cleaned, lake.path(SILVER, name), nulls=null_percents(cleaned.columns)
    )
    rows_before = table.count() if rows_before is None else rows_before
    report = {
        "rows": metrics["rows"],
        "duplicates_removed": rows_before - metrics["rows"],
        "null_percents": {
            column: percent
            for column, percent in zip(cleaned.columns, metrics["nulls"])
            if percent
        },
    }
    log.info("Silver %s: %s", name, report)
    return report


def _count_unmatched_students(lake: Lake) -> int | None:
    students = lake.read(SILVER, SILVER_STUDENTS)
    results = lake.read(SILVER, MUNICIPAL_RESULTS)
    if "id_municipio" not in results.columns:
        return None
    (unmatched,) = orphan_count(students, results, "id_municipio").first()
    log.info(
        "Silver %s: %d rows have no municipality in the results",
        SILVER_STUDENTS,
        unmatched,
    )
    return unmatched
