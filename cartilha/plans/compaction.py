"""Compact single-event JSON files into Parquet, so readers don't open millions of small files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.combining import run_concurrently
from cartilha.schema import EVENT_FIELDS, schema_of
from cartilha.sources import events
from cartilha.sources.lake import (
    BRONZE,
    INGESTION_DATE,
    QUARANTINE,
    Lake,
    day_folders,
    read_or_empty,
    replace_days,
)
from cartilha.sources.scratch import materialize
from cartilha.sources.upserts import KeyedTable

COMPACTED_EVENTS = "eventos_compactados"
UNREADABLE_FILES = "arquivos_eventos"

_COMPACTED_SCHEMA = schema_of(
    "caminho", events.FILE_VERSION, *EVENT_FIELDS, INGESTION_DATE
)
_UNREADABLE_SCHEMA = schema_of("caminho", "conteudo", INGESTION_DATE)


def compacted_events(lake: Lake) -> KeyedTable:
    """Return the compacted events table, keyed by source path and partitioned by ingestion date."""
    path = lake.path(BRONZE, COMPACTED_EVENTS)
    return KeyedTable(lake.spark, path, _COMPACTED_SCHEMA, ["caminho"], INGESTION_DATE)


def uncompacted_files(lake: Lake) -> DataFrame:
    """Read the files in the landing folder that are new or modified since compaction."""
    compacted = compacted_events(lake).read()
    return events.read_event_files(lake.spark, events.landing_folder(lake), compacted)


def unreadable_files(lake: Lake) -> DataFrame:
    """Return the quarantined files with their raw content."""
    return read_or_empty(
        lake.spark, lake.path(QUARANTINE, UNREADABLE_FILES), _UNREADABLE_SCHEMA
    )


def compact_event_files(lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """Upsert events from readable files and quarantine the unreadable files.

    `files` is a DataFrame of files and defaults to the lake's landing folder. Reruns are
    idempotent and remove repaired files from quarantine. Source files are not modified and can be
    archived afterwards: stored records are retained, and Silver also reads the compacted events.

    Returns a manifest of each stored or ignored file with its `status`, ingestion date and event.
    """
    if files is None:
        files = uncompacted_files(lake)
    else:
        files = files.withColumn(events.FILE_VERSION, F.lit(None).cast("string"))
    unreadable_text = F.when(F.col("status") == events.UNREADABLE, F.col("conteudo"))
    parsed = materialize(
        events.parse_event_files(files).withColumn("conteudo", unreadable_text)
    )
    readable = parsed.filter(F.col("status") == events.OK).select(
        *_COMPACTED_SCHEMA.names
    )
    jobs = {
        "readable": lambda: compacted_events(lake).upsert(readable),
        "unreadable": lambda: _update_quarantine(lake, parsed),
    }
    run_concurrently(lake.spark, jobs)

    manifest = compacted_events(lake).read().withColumn("status", F.lit(events.OK))
    skipped_by_status = {
        events.UNREADABLE: unreadable_files(lake),
        events.IGNORED: parsed.filter(F.col("status") == events.IGNORED),
    }
    for status, df in skipped_by_status.items():
        entries = df.select("caminho", F.lit(status).alias("status"))
        manifest = manifest.unionByName(entries, allowMissingColumns=True)
    ingestion_date = events.arrival_day().alias(INGESTION_DATE)
    return manifest.select("caminho", "status", ingestion_date, *EVENT_FIELDS)


def _update_quarantine(lake: Lake, parsed: DataFrame) -> None:
    """Recompute the quarantine entries for the parsed files, preserving those for other files."""
    path = lake.path(QUARANTINE, UNREADABLE_FILES)
    df = parsed.filter(F.col("status") == events.UNREADABLE).select(
        *_UNREADABLE_SCHEMA.names
    )
    existing_partitions = day_folders(lake.spark, path)
    if existing_partitions:
        unchanged = unreadable_files(lake).join(parsed, "caminho", "left_anti")
        df = df.unionByName(materialize(unchanged))
    replace_days(df, path, existing_partitions)
