"""End-to-end pipeline from the source tables and the event stream to Gold."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.combining import union_all
from cartilha.operators.small import small_table
from cartilha.plans.bronze import run_bronze
from cartilha.plans.extracts import ENTITIES
from cartilha.plans.gold import GOLD_TABLES, run_gold
from cartilha.plans.silver import (
    SILVER_EVENTS,
    SILVER_TABLES,
    run_silver,
    run_silver_events,
)
from cartilha.plans.validation import run_quality
from cartilha.schema import schema_of
from cartilha.sources.events import EVENTS, read_landed_events
from cartilha.sources.lake import (
    BRONZE,
    GOLD,
    SILVER,
    Lake,
    day_folders,
    find_committed_folder,
)
from cartilha.sources.tables import SourceTables
from cartilha.streaming.landing import land_events, land_events_by_id

log = logging.getLogger(__name__)

STAGES = ("bronze", "landing", "silver", "quality", "gold")


def run_lake(
    lake: Lake,
    sources: SourceTables | None = None,
    event_stream: DataFrame | None = None,
    run_date: str | None = None,
    stages: Collection[str] = STAGES,
) -> DataFrame:
    """Run `stages` (default: all) in pipeline order and return the lake's `inventory`.

    Bronze requires `sources`. Landing ingests the data currently available in `event_stream`, if
    given. Stages share data only through stored tables, and each either overwrites its previous
    output or resumes from its checkpoint, so it is safe to rerun after any interruption.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {', '.join(STAGES)}."
        )
    if "bronze" in stages:
        if sources is None:
            raise ValueError("The bronze stage needs the source tables.")
        run_bronze(sources, lake, run_date)
    if "landing" in stages and event_stream is not None:
        land_events(event_stream, lake).awaitTermination()
    if "silver" in stages:
        run_silver(lake)
    if "quality" in stages:
        for check in run_quality(lake).filter(~F.col("passed")).collect():
            log.info("Failed check: %s", check.asDict())
    if "gold" in stages:
        run_gold(lake)
    return inventory(lake)


def run_events_by_id(lake: Lake, event_stream: DataFrame) -> dict:
    """Upsert the stream's available events by ID and rebuild the Silver events from all dates.

    A correction that arrives on the same day as its event also replaces it in Silver, unless
    another date partition or landing method retains the earlier record. Returns the report from
    `run_silver_events`. Safe to rerun after any interruption.
    """
    land_events_by_id(event_stream, lake).awaitTermination()
    return run_silver_events(lake)


def inventory(lake: Lake) -> DataFrame:
    """Return each dataset's row count, or 0 if unwritten. Bronze uses the latest snapshot.

    Parquet tables are counted from their footers, in a single job.
    """
    spark = lake.spark
    paths = {(BRONZE, name): _latest_snapshot_folder(lake, name) for name in ENTITIES}
    silver_tables = [*SILVER_TABLES.values(), SILVER_EVENTS]
    paths |= {(SILVER, name): lake.path(SILVER, name) for name in silver_tables}
    paths |= {(GOLD, name): lake.path(GOLD, name) for name in GOLD_TABLES}

    datasets = {(BRONZE, EVENTS): read_landed_events(lake)}
    for dataset, path in paths.items():
        if committed_path := path and find_committed_folder(spark, path):
            datasets[dataset] = spark.read.schema(schema_of("ano")).parquet(
                committed_path
            )
    counts = [
        df.select(*map(F.lit, [layer, name, 1])).toDF("layer", "dataset", "row_count")
        for (layer, name), df in datasets.items()
    ]
    zero_counts = [(layer, name, 0) for layer, name in [(BRONZE, EVENTS), *paths]]
    counts.append(
        small_table(spark, zero_counts, "layer string, dataset string, row_count long")
    )
    return (
        union_all(counts)
        .groupBy("layer", "dataset")
        .agg(F.sum("row_count").alias("row_count"))
    )


def _latest_snapshot_folder(lake: Lake, entity: str) -> str | None:
    return max(
        day_folders(lake.spark, lake.path(BRONZE, entity)).values(), default=None
    )
