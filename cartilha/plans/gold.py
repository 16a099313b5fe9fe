"""Gold layer: literacy rates by municipality and by year, and municipal rates versus targets."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import is_literate
from cartilha.functions.numbers import rounded_percent
from cartilha.operators.cleaning import normalize, select_by_prefix
from cartilha.operators.combining import run_concurrently
from cartilha.operators.joins import join_on
from cartilha.plans.extracts import MUNICIPAL_TARGETS
from cartilha.plans.silver import SILVER_STUDENTS
from cartilha.schema import MUNICIPALITY_YEAR, TARGET_PREFIX
from cartilha.sources.lake import GOLD, SILVER, Lake
from cartilha.sources.scratch import materialize
from cartilha.sources.snapshots import read_snapshot

log = logging.getLogger(__name__)

MUNICIPAL_INDICATOR = "indicador_por_municipio"
TARGETS_VS_RESULTS = "metas_vs_resultados"
YEARLY_RATES = "evolucao_temporal"
GOLD_TABLES = [MUNICIPAL_INDICATOR, TARGETS_VS_RESULTS, YEARLY_RATES]

MUNICIPAL_RATE = "taxa_alfabetizacao_calculada"
NATIONAL_RATE = "taxa_alfabetizacao_media"


def literacy_counts(
    students: DataFrame, keys: Sequence[str] = MUNICIPALITY_YEAR, *extra_aggs: Column
) -> DataFrame:
    """Count each group's rows (`students`), `literate` rows and rows with an ID (`total_alunos`).

    Null keys form their own groups. Unlike rates, these counts can be rolled up to any larger
    area. `extra_aggs` are additional aggregates to compute in the same pass.
    """
    return students.groupBy(*keys).agg(
        F.count("*").alias("students"),
        F.count_if(is_literate()).alias("literate"),
        F.count("id_aluno").alias("total_alunos"),
        *extra_aggs,
    )


def municipal_indicator(counts: DataFrame) -> DataFrame:
    """Return each group's literacy percentage and `total_alunos` from `literacy_counts`.

    The rate is unweighted and covers all rows, including absent students and missing IDs.
    """
    keys = counts.drop("students", "literate", "total_alunos").columns
    rate = rounded_percent("literate", "students").alias(MUNICIPAL_RATE)
    return counts.select(*keys, rate, "total_alunos")


def yearly_rates(counts: DataFrame) -> DataFrame:
    """Compute yearly national rates from `literacy_counts`, over students, not municipalities."""
    rate = rounded_percent(F.sum("literate"), F.sum("students")).alias(NATIONAL_RATE)
    return counts.groupBy("ano").agg(rate)


def sort_by_year(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Sort by year, nulls last. Tie-breakers let a large year span several partitions."""
    return df.orderBy(*map(F.asc_nulls_last, ["ano", *tie_breakers]))


def join_targets(indicator: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join all target columns to the indicator on municipality and edition year.

    School networks with identical targets are deduplicated; those with different targets produce
    one row each. Results without targets are kept. The join is null-safe.
    """
    distinct_targets = select_by_prefix(
        targets, MUNICIPALITY_YEAR, TARGET_PREFIX
    ).distinct()
    return join_on(indicator, distinct_targets, MUNICIPALITY_YEAR, null_matches=True)


def read_latest_targets(lake: Lake) -> DataFrame:
    """Read the latest Bronze snapshot of municipal targets, normalized but not deduplicated."""
    return normalize(read_snapshot(lake, MUNICIPAL_TARGETS))


def run_gold(lake: Lake) -> dict[str, int]:
    """Overwrite the three Gold tables, then save and return a report of their row counts.

    All three tables derive from counts computed in a single scan of four Silver columns.
    """
    targets = read_latest_targets(lake)
    counts = materialize(literacy_counts(lake.read(SILVER, SILVER_STUDENTS)))
    indicator = municipal_indicator(counts)
    tables = {
        MUNICIPAL_INDICATOR: indicator,
        TARGETS_VS_RESULTS: join_targets(indicator, targets),
        YEARLY_RATES: sort_by_year(yearly_rates(counts)),
    }
    report = run_concurrently(
        lake.spark,
        {name: partial(lake.replace, GOLD, name, df) for name, df in tables.items()},
    )
    log.info("Gold rows written: %s", report)
    lake.save_report("gold", report)
    return report
