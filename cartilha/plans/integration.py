"""Denormalized analysis table of students enriched with their locations' results and targets.

Students with the same municipality, year, grade and school network form a cohort and share these
metrics. The seven sources are joined at cohort level, so the student rows need only one join.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartilha.functions.literacy import target_for_row_year
from cartilha.operators.joins import coalesce_if_tiny, lookup, lookup_groups
from cartilha.plans import extracts
from cartilha.plans.assessment import Assessment
from cartilha.schema import MUNICIPALITY_YEAR, STATE_YEAR
from cartilha.sources.lake import GOLD, Lake
from cartilha.sources.scratch import materialize
from cartilha.sources.tables import SourceTables

log = logging.getLogger(__name__)

INTEGRATED_STUDENTS = "alunos_integrados"

_COHORT = [*MUNICIPALITY_YEAR, "serie", "rede"]


class _SourceMetrics(NamedTuple):
    """A source's lookup table for enriching cohorts, unique on the join `keys`."""

    table: DataFrame
    keys: list[str]


def run_integration(lake: Lake, sources: SourceTables) -> dict:
    """Rebuild the integrated table from the six Silver entities and the source directory tables.

    Each Silver student row produces one output row. If a source has several matching values, the
    maximum is used; if it has none, or a key or label is null, the metric is null. Each year's
    target comes from that year's edition, across all school networks. Saves and returns a report
    of the `rows` written and the `unmatched_rows` per source.
    """
    assessment = Assessment(sources, lake)
    students = assessment.students()
    lookups = _metrics_by_source(assessment)

    # Cohort-level columns are restored by the join, so student rows can be shuffled without them.
    cohort_cols = [
        name for name in students.columns if name in (*_COHORT, "id_municipio_nome")
    ]
    cohorts = materialize(
        students.groupBy(*cohort_cols).agg(F.count("*").alias("students"))
    )
    enriched, observation = cohorts, Observation()
    for name, (lookup_df, keys) in lookups.items():
        enriched = lookup(enriched, lookup_df.withColumn(name, F.lit(True)), keys)
    unmatched = [
        F.sum(F.when(F.isnull(name), F.col("students"))).alias(name) for name in lookups
    ]
    enriched = materialize(
        enriched.observe(observation, *unmatched).drop("students", *lookups)
    )

    integrated = lookup_groups(students, enriched, cohort_cols)
    report = {
        "rows": lake.replace(GOLD, INTEGRATED_STUDENTS, integrated),
        "unmatched_rows": {name: count or 0 for name, count in observation.get.items()},
    }
    log.info("Gold %s: %s", INTEGRATED_STUDENTS, report)
    lake.save_report("integration", report)
    return report


def _metrics_by_source(data: Assessment) -> dict[str, _SourceMetrics]:
    """Return the lookups in output column order. The first adds the state key that others need."""

    def aggregate_results(
        entity: str, level: str, location_year_keys: list[str]
    ) -> _SourceMetrics:
        keys = [*location_year_keys, "serie", "rede"]
        rate = F.max("taxa_alfabetizacao").alias(f"{level}_rate")
        score = F.max("media_portugues").alias(f"{level}_score")
        return _SourceMetrics(
            coalesce_if_tiny(data.cleaned(entity)).groupBy(*keys).agg(rate, score), keys
        )

    def aggregate_targets(entity: str, level: str, keys: list[str]) -> _SourceMetrics:
        targets = coalesce_if_tiny(data.cleaned(entity))
        target = F.max(target_for_row_year(targets.columns)).alias(f"{level}_target")
        return _SourceMetrics(targets.groupBy(*keys).agg(target).dropna(), keys)

    specs = [
        (
            extracts.MUNICIPAL_RESULTS,
            aggregate_results,
            "municipality",
            MUNICIPALITY_YEAR,
        ),
        (extracts.STATE_RESULTS, aggregate_results, "state", STATE_YEAR),
        (
            extracts.MUNICIPAL_TARGETS,
            aggregate_targets,
            "municipality",
            MUNICIPALITY_YEAR,
        ),
        (extracts.STATE_TARGETS, aggregate_targets, "state", STATE_YEAR),
        (extracts.NATIONAL_TARGETS, aggregate_targets, "national", ["ano"]),
    ]
    return {
        "diretorio_municipio": _SourceMetrics(
            data.municipality_states(), ["id_municipio"]
        ),
        "diretorio_uf": _SourceMetrics(data.states().drop("nome"), ["sigla_uf"]),
        **{
            entity: aggregate(entity, level, keys)
            for entity, aggregate, level, keys in specs
        },
    }
