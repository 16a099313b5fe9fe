"""Query wrappers that run the lake's jobs and extracts on a directory of Parquet source tables.

A query that writes tables creates a new lake in the cluster's shared directory, runs the required
upstream stages, and reads back the output. For a persistent lake, call the job directly or use
`python -m cartilha run`.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.combining import run_concurrently
from cartilha.operators.small import small_table
from cartilha.plans import extracts, gold
from cartilha.plans.assessment import Assessment
from cartilha.plans.bronze import run_bronze
from cartilha.plans.compaction import compact_event_files
from cartilha.plans.extracts import extract
from cartilha.plans.full_run import run_lake
from cartilha.plans.integration import INTEGRATED_STUDENTS, run_integration
from cartilha.plans.repair import run_repair
from cartilha.plans.silver import SILVER_STUDENTS, SILVER_TABLES, run_silver
from cartilha.plans.validation import run_quality, run_quarantine
from cartilha.schema import STUDENT_COLUMNS
from cartilha.sources.events import EVENTS
from cartilha.sources.lake import GOLD, QUARANTINE, REPAIRED, SILVER, Lake
from cartilha.sources.snapshots import LINEAGE_COLUMNS, with_lineage, write_snapshot
from cartilha.sources.tables import SourceTables, stream_table

# Snapshots use a fixed ingestion date so that query results are reproducible.
RUN_DAY = "2026-12-01"


def extract_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract students, adding the municipality name and decoding five coded columns."""
    return extract(SourceTables.at(spark, sf_dir), extracts.STUDENTS)


def extract_municipality_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract published municipal results with municipality names and decoded grade and network."""
    return extract(SourceTables.at(spark, sf_dir), extracts.MUNICIPAL_RESULTS)


def extract_state_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract published state results with state names and decoded grade and network."""
    return extract(SourceTables.at(spark, sf_dir), extracts.STATE_RESULTS)


def extract_municipality_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract municipal targets for 2024 to 2030 with municipality names."""
    return extract(SourceTables.at(spark, sf_dir), extracts.MUNICIPAL_TARGETS)


def extract_state_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract state targets for 2024 to 2030 with state names."""
    return extract(SourceTables.at(spark, sf_dir), extracts.STATE_TARGETS)


def extract_national_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the national rate, participation and targets for 2024 to 2030."""
    return extract(SourceTables.at(spark, sf_dir), extracts.NATIONAL_TARGETS)


def preview_students(spark: SparkSession, sf_dir: str, rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows of the student extract for inspection before it is written."""
    sources = SourceTables.at(spark, sf_dir)
    raw_df = sources["alunos"].select(*STUDENT_COLUMNS)
    sample_df = spark.createDataFrame(raw_df.limit(rows).toArrow(), raw_df.schema)
    return extract(sources, extracts.STUDENTS, sample_df).limit(rows)


def bronze_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the six Bronze snapshots and return the row and column counts per entity."""
    report = run_bronze(SourceTables.at(spark, sf_dir), Lake.fresh(spark), RUN_DAY)
    return small_table(
        spark,
        [
            (name, s["ingestion_date"], s["rows"], s["columns"])
            for name, s in report.items()
        ],
        "entity string, ingestion_date string, row_count long, column_count long",
    )


def silver_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Bronze, then Silver with the archived event files, and return the Silver students."""
    sources = SourceTables.at(spark, sf_dir)
    lake = Lake.fresh(spark)
    run_bronze(sources, lake, RUN_DAY)
    run_silver(lake, sources["arquivos_eventos"])
    return lake.read(SILVER, SILVER_STUDENTS)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run duplicate and null checks on the Silver students, with an overall result per type."""
    lake = Lake.fresh(spark)
    store_in_silver(Assessment.open(spark, sf_dir), lake, extracts.STUDENTS)
    return run_quality(lake)


def student_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the Silver students and return the quarantined rows with their failure reasons."""
    sources = SourceTables.at(spark, sf_dir)
    lake = _lake_with_silver(
        spark, sources, [extracts.STUDENTS, extracts.MUNICIPAL_RESULTS]
    )
    run_quarantine(lake)
    return lake.read(QUARANTINE, SILVER_STUDENTS).drop(*LINEAGE_COLUMNS)


def student_integration_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return students joined with the results and targets for their locations."""
    sources = SourceTables.at(spark, sf_dir)
    lake = _lake_with_silver(spark, sources, extracts.ENTITIES)
    run_integration(lake, sources)
    return lake.read(GOLD, INTEGRATED_STUDENTS)


def orphan_repair_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remap students' discontinued municipality codes and return the rebuilt indicator."""
    sources = SourceTables.at(spark, sf_dir)
    lake = _lake_with_silver(
        spark, sources, [extracts.STUDENTS, extracts.MUNICIPAL_RESULTS]
    )
    run_repair(lake, sources)
    return lake.read(REPAIRED, gold.MUNICIPAL_INDICATOR)


def gold_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the three Gold tables and return the municipal rates joined with their targets."""
    assessment = Assessment.open(spark, sf_dir)
    lake = Lake.fresh(spark)
    entity = extracts.MUNICIPAL_TARGETS
    input_jobs = {
        "students": lambda: store_in_silver(assessment, lake, extracts.STUDENTS),
        "targets": lambda: write_snapshot(
            lake, entity, assessment.extracted(entity), RUN_DAY
        ),
    }
    run_concurrently(spark, input_jobs)
    gold.run_gold(lake)
    return lake.read(GOLD, gold.TARGETS_VS_RESULTS)


def targets_vs_results(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join yearly municipal rates with their targets in a single plan, without writing tables."""
    assessment = Assessment.open(spark, sf_dir, lake)
    indicator = gold.municipal_indicator(assessment.municipal_counts())
    return gold.join_targets(
        indicator, assessment.published(extracts.MUNICIPAL_TARGETS)
    )


def rate_by_municipality(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the Gold literacy rate and student count per municipality and year."""
    counts = Assessment.open(spark, sf_dir, lake).municipal_counts()
    output_lake = Lake.fresh(spark)
    output_lake.replace(
        GOLD, gold.MUNICIPAL_INDICATOR, gold.municipal_indicator(counts)
    )
    return output_lake.read(GOLD, gold.MUNICIPAL_INDICATOR)


def rate_by_year(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write and return the Gold time series of the national literacy rate, sorted by year."""
    counts = gold.literacy_counts(
        Assessment.open(spark, sf_dir, lake).students(), ["ano"]
    )
    output_lake = Lake.fresh(spark)
    output_lake.replace(
        GOLD, gold.YEARLY_RATES, gold.sort_by_year(gold.yearly_rates(counts))
    )
    return gold.sort_by_year(output_lake.read(GOLD, gold.YEARLY_RATES))


def event_file_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the archived event files by arrival date and return the status of each file."""
    files = SourceTables.at(spark, sf_dir)["arquivos_eventos"]
    return compact_event_files(Lake.fresh(spark), files)


def lake_full_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on an empty lake and return the row counts per layer and dataset."""
    sources = SourceTables.at(spark, sf_dir)
    return run_lake(
        Lake.fresh(spark), sources, stream_table(spark, sf_dir, EVENTS), RUN_DAY
    )


def store_in_silver(data: Assessment, lake: Lake, entity: str) -> int:
    """Write one entity's Silver table directly from the sources, bypassing Bronze."""
    cleaned = with_lineage(data.cleaned(entity), F.lit(RUN_DAY))
    return lake.replace(SILVER, SILVER_TABLES[entity], cleaned)


def _lake_with_silver(
    spark: SparkSession, sources: SourceTables, entities: Iterable[str]
) -> Lake:
    assessment = Assessment(sources)
    lake = Lake.fresh(spark)
    run_concurrently(
        spark,
        {name: partial(store_in_silver, assessment, lake, name) for name in entities},
    )
    return lake
