"""Shared input datasets for audits, analyses and models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import municipality_key, state_key
from cartilha.operators.cleaning import clean, normalize
from cartilha.operators.joins import find_orphans
from cartilha.plans.extracts import (
    ENTITIES,
    MUNICIPAL_RESULTS,
    STUDENTS,
    extract,
    extract_cleaned,
)
from cartilha.plans.gold import literacy_counts
from cartilha.plans.silver import SILVER_TABLES
from cartilha.schema import EVENT_FIELDS, STUDENT_COLUMNS
from cartilha.sources.events import EVENTS
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.scratch import materialize
from cartilha.sources.snapshots import LINEAGE_COLUMNS, read_snapshot
from cartilha.sources.tables import SourceTables


@dataclass(frozen=True)
class Assessment:
    """Access to the assessment data at each processing stage, without lineage columns.

    With a `lake`, entities are read from its Bronze and Silver layers, so decoding and the wide
    deduplication shuffle run only once. Otherwise they are derived from the sources on the fly,
    with the same result. Directories and other raw tables are always read from the sources.
    """

    sources: SourceTables
    lake: Lake | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, lake: Lake | None = None
    ) -> "Assessment":
        """Create an assessment from the source tables at `location`; see `SourceTables.at`."""
        return cls(SourceTables.at(spark, location), lake)

    def normalized(self, source: str) -> DataFrame:
        """Return a source table with normalized keys and no NaN, not decoded or deduplicated."""
        return normalize(self.sources[source])

    def extracted(self, entity: str) -> DataFrame:
        """Return the Bronze version of an entity."""
        if self.lake is None:
            return extract(self.sources, entity)
        return read_snapshot(self.lake, entity).drop(*LINEAGE_COLUMNS)

    def cleaned(self, entity: str) -> DataFrame:
        """Return the Silver version of an entity."""
        if self.lake is None:
            return extract_cleaned(self.sources, entity)
        return self.lake.read(SILVER, SILVER_TABLES[entity]).drop(*LINEAGE_COLUMNS)

    def published(self, entity: str) -> DataFrame:
        """Return normalized keys and metrics, for callers that ignore labels and duplicates."""
        return (
            self.cleaned(entity)
            if self.lake
            else self.normalized(ENTITIES[entity].source)
        )

    def students(self) -> DataFrame:
        """Return the decoded and cleaned student rows."""
        return self.cleaned(STUDENTS)

    def earlier_students(self) -> DataFrame:
        """Return decoded and cleaned historical student rows, which are not stored in the lake."""
        archive = self.sources["alunos_historico"].select(*STUDENT_COLUMNS)
        return extract_cleaned(self.sources, STUDENTS, archive)

    def student_places(self) -> DataFrame:
        """Return each raw student row's `id_municipio`, for cheap skew detection."""
        return self.published(STUDENTS).select("id_municipio")

    def orphan_students(self) -> DataFrame:
        """Return the `students` whose municipality has no results, decoding only those rows."""
        results = self.published(MUNICIPAL_RESULTS)
        if self.lake:
            return find_orphans(self.students(), results, "id_municipio")
        raw = self.sources[ENTITIES[STUDENTS].source]
        keyed = raw.select(
            *STUDENT_COLUMNS, municipality_key("id_municipio").alias("place")
        )
        orphans = find_orphans(
            keyed, results.withColumnRenamed("id_municipio", "place"), "place"
        )
        return extract_cleaned(
            self.sources, STUDENTS, materialize(orphans.drop("place"))
        )

    def events(self) -> DataFrame:
        """Return the cleaned and deduplicated source events."""
        return clean(self.sources[EVENTS].select(*EVENT_FIELDS))

    def municipal_counts(self) -> DataFrame:
        """Return `literacy_counts` by municipality and year."""
        return literacy_counts(self.students())

    def municipality_states(self) -> DataFrame:
        """Return one row per `id_municipio` with its `sigla_uf`, using the minimum on conflict."""
        directory = self.normalized("diretorio_municipio").dropna(subset="id_municipio")
        return directory.groupBy("id_municipio").agg(
            F.min("sigla_uf").alias("sigla_uf")
        )

    def states(self) -> DataFrame:
        """Return one row per `sigla_uf` with `nome` and `regiao`, using the minimum on conflict."""
        directory = self.sources["diretorio_uf"].dropna(subset="sigla")
        return directory.groupBy(state_key("sigla").alias("sigla_uf")).agg(
            F.min("nome").alias("nome"), F.min("regiao").alias("regiao")
        )
