"""Bronze layer: unmodified, dated snapshots of every entity, kept for audits and reprocessing."""

import logging
from functools import partial

from cartilha.functions.times import run_day
from cartilha.operators.combining import run_concurrently
from cartilha.plans.extracts import ENTITIES, extract
from cartilha.sources.lake import Lake
from cartilha.sources.snapshots import LINEAGE_COLUMNS, write_snapshot
from cartilha.sources.tables import SourceTables

log = logging.getLogger(__name__)


def run_bronze(
    sources: SourceTables, lake: Lake, run_date: str | None = None
) -> dict[str, dict]:
    """Write each entity's extract as the snapshot for `run_date` (default: today in UTC).

    Saves and returns a report of each entity's `ingestion_date`, `rows` and `columns`.
    """
    run_date = run_day(run_date)

    def ingest(entity: str) -> dict:
        df = extract(sources, entity)
        row_count = write_snapshot(lake, entity, df, run_date)
        log.info("Bronze %s: %d rows stored for %s", entity, row_count, run_date)
        column_count = len(df.columns) + len(LINEAGE_COLUMNS)
        return {"ingestion_date": run_date, "rows": row_count, "columns": column_count}

    report = run_concurrently(
        lake.spark, {entity: partial(ingest, entity) for entity in ENTITIES}
    )
    lake.save_report("bronze", report)
    return report
