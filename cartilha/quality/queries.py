"""Data quality checks and audits, exposed as queries over a directory of Parquet source tables.

If `lake` is provided, entities are read from its Bronze and Silver layers; see `Assessment`.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.combining import union_with_label, union_all
from cartilha.operators.joins import lookup
from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import (
    ENTITIES,
    MUNICIPAL_RESULTS,
    MUNICIPAL_TARGETS,
    STATE_RESULTS,
    STATE_TARGETS,
    STUDENTS,
)
from cartilha.quality import checks, deliveries, profiles, published, recoding, students
from cartilha.schema import EVENT_FIELDS
from cartilha.sources.events import EVENTS
from cartilha.sources.lake import Lake
from cartilha.sources.tables import SourceTables

# Geographic key column of each published results or targets table.
PUBLISHED_PLACES = {
    MUNICIPAL_RESULTS: "id_municipio",
    MUNICIPAL_TARGETS: "id_municipio",
    STATE_RESULTS: "sigla_uf",
    STATE_TARGETS: "sigla_uf",
}

# Foreign key relationships as (child entity, parent entity, join key).
RELATIONS = [
    (STUDENTS, MUNICIPAL_RESULTS, "id_municipio"),
    (STUDENTS, MUNICIPAL_TARGETS, "id_municipio"),
    (MUNICIPAL_TARGETS, MUNICIPAL_RESULTS, "id_municipio"),
    (STATE_TARGETS, STATE_RESULTS, "sigla_uf"),
    (STUDENTS, STATE_RESULTS, "sigla_uf"),
]


def table_volumes(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count the rows and data columns in each Bronze entity and the events table."""
    tables = _entities_and_events(Assessment.open(spark, sf_dir, lake))
    return union_with_label(
        "entity", {name: profiles.volume(df) for name, df in tables.items()}
    )


def key_normalization_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the state and municipality keys changed by normalisation, with affected row counts."""
    sources = SourceTables.at(spark, sf_dir)
    key_columns = {"alunos": "id_municipio", **PUBLISHED_PLACES, EVENTS: "uf_sigla"}
    audits = {
        name: profiles.rewritten_keys(sources[name], key)
        for name, key in key_columns.items()
    }
    return union_with_label("source_table", audits)


def dedup_audit(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count the rows that deduplication removes from each entity and the events table."""
    tables = _entities_and_events(Assessment.open(spark, sf_dir, lake))
    audits = {name: profiles.deduplication_counts(df) for name, df in tables.items()}
    return union_with_label("entity", audits)


def null_profile(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Compute the null percentage per column for each cleaned entity and the events table."""
    assessment = Assessment.open(spark, sf_dir, lake)
    tables = {name: assessment.cleaned(name) for name in ENTITIES} | {
        EVENTS: assessment.events()
    }
    return union_with_label(
        "entity", {name: profiles.null_profile(df) for name, df in tables.items()}
    )


def check_duplicates(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count exact duplicates and business key duplicates in each Bronze entity."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return union_all(
        checks.duplicate_checks(assessment.extracted(name), name, entity.key)
        for name, entity in ENTITIES.items()
    )


def check_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count exact duplicates in each entity's source table, before decoding can add more."""
    sources = SourceTables.at(spark, sf_dir)
    table_names = [entity.source for entity in ENTITIES.values()]
    return union_all(
        checks.duplicate_checks(sources[name], name) for name in table_names
    )


def check_key_duplicates(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count the business key duplicates remaining in each entity after cleaning."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return union_all(
        checks.key_check(assessment.cleaned(name), name, entity.key)
        for name, entity in ENTITIES.items()
    )


def check_critical_nulls(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check each Bronze entity for null keys and null literacy rates."""
    assessment = Assessment.open(spark, sf_dir, lake)
    critical_columns = [*students.CRITICAL_COLUMNS, "taxa_alfabetizacao"]
    return union_all(
        checks.null_checks(assessment.extracted(name), name, critical_columns)
        for name in ENTITIES
    )


def check_referential_integrity(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Check each foreign key relationship between the cleaned entities for orphan rows."""
    assessment = Assessment.open(spark, sf_dir, lake)
    tables = {
        name: assessment.cleaned(name) for name in {child for child, _, _ in RELATIONS}
    }
    return union_all(
        checks.referential_check(
            tables[child], child, assessment.published(parent), parent, key
        )
        for child, parent, key in RELATIONS
    )


def municipality_match_audit(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count student rows per municipality and flag whether it has published results."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return students.municipality_matches(
        assessment.students(), assessment.published(MUNICIPAL_RESULTS)
    )


def unmatched_count(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count the student rows whose municipality has no published results."""
    assessment = Assessment.open(spark, sf_dir, lake)
    return checks.orphan_count(
        assessment.students(), assessment.published(MUNICIPAL_RESULTS), "id_municipio"
    )


def orphan_rows(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Return the student rows whose municipality has no published results."""
    return Assessment.open(spark, sf_dir, lake).orphan_students()


def lookup_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find student codes and municipality keys whose extraction lookups yield nulls or fan out."""
    sources = SourceTables.at(spark, sf_dir)
    lookup_tables = sources["dicionario"], sources["diretorio_municipio"]
    return students.lookup_losses(
        sources["alunos"], *lookup_tables, ENTITIES[STUDENTS].coded
    )


def student_key_conflicts(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find students with multiple rows in a year and list the conflicting columns."""
    return students.key_conflicts(
        Assessment.open(spark, sf_dir, lake).extracted(STUDENTS)
    )


def cut_score_audit(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Count mismatches between the literacy label and the cut score, per municipality and year."""
    return students.cut_score_disagreements(
        Assessment.open(spark, sf_dir, lake).students()
    )


def school_score_anomalies(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Find schools whose year-over-year change in mean score is an outlier."""
    return students.score_anomalies(Assessment.open(spark, sf_dir, lake).students())


def published_rate_reconciliation(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile published municipal rates with rates recomputed from the student data."""
    assessment = Assessment.open(spark, sf_dir, lake)
    results = assessment.cleaned(MUNICIPAL_RESULTS)
    return published.rate_reconciliation(assessment.students(), results, "id_municipio")


def state_rate_reconciliation(
    spark: SparkSession, sf_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Reconcile published state rates with rates recomputed from the student data."""
    assessment = Assessment.open(spark, sf_dir, lake)
    states = assessment.municipality_states()
    students_with_state = lookup(
        assessment.students(),
        states,
        ["id_municipio"],
        like=assessment.student_places(),
    )
    return published.rate_reconciliation(
        students_with_state, assessment.cleaned(STATE_RESULTS), "sigla_uf"
    )


def published_value_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find out-of-range percentages, invalid level share totals and decreasing targets."""
    assessment = Assessment.open(spark, sf_dir)
    violations = {
        name: published.rule_violations(assessment.normalized(name), geo_key)
        for name, geo_key in PUBLISHED_PLACES.items()
    }
    return union_with_label("source_table", violations)


def municipality_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each municipality-year has students, results, targets and a directory entry."""
    assessment = Assessment.open(spark, sf_dir)
    table_names = [
        "alunos",
        MUNICIPAL_RESULTS,
        MUNICIPAL_TARGETS,
        "diretorio_municipio",
    ]
    return published.coverage(*map(assessment.normalized, table_names))


def orphan_successor_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the likely successor of each municipality code that has no published results."""
    assessment = Assessment.open(spark, sf_dir)
    return recoding.successor_codes(
        assessment.normalized("alunos"), assessment.published(MUNICIPAL_RESULTS)
    )


def municipality_code_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group municipality codes into areas that are comparable across years."""
    return recoding.stable_areas(Assessment.open(spark, sf_dir).normalized("alunos"))


def event_payload_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find event IDs delivered with conflicting payloads and list the fields that differ."""
    return deliveries.payload_conflicts(
        Assessment.open(spark, sf_dir).normalized(EVENTS)
    )


def _entities_and_events(assessment: Assessment) -> dict[str, DataFrame]:
    entities = {name: assessment.extracted(name) for name in ENTITIES}
    return entities | {EVENTS: assessment.sources[EVENTS].select(*EVENT_FIELDS)}
