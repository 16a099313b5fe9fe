"""Remap students' discontinued municipality codes to current ones to keep time series continuous.

The new codes are inferred, so the repaired tables are stored separately from Silver and Gold, and
each student row retains its original code.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import join_on, lookup
from cartilha.plans import gold
from cartilha.plans.assessment import Assessment
from cartilha.plans.extracts import MUNICIPAL_RESULTS
from cartilha.plans.silver import SILVER_STUDENTS
from cartilha.quality.recoding import safe_recodings, successor_evidence
from cartilha.schema import MUNICIPALITY_YEAR
from cartilha.sources.lake import REPAIRED, SILVER, Lake
from cartilha.sources.scratch import materialize
from cartilha.sources.tables import SourceTables

log = logging.getLogger(__name__)

APPLIED_CODES = "codigos_substituidos"
ORIGINAL_CODE = "id_municipio_original"


def run_repair(lake: Lake, sources: SourceTables) -> dict[str, int]:
    """Overwrite the applied code mapping, the repaired students and their municipal indicator.

    Reads students and results from Silver, and the municipality directory from `sources`.
    `safe_recodings` selects the codes to replace. Saves and returns a report with the number of
    replaced codes, orphan rows before and after the repair, and rows with a null code, which are
    not counted as orphans.
    """
    students = lake.read(SILVER, SILVER_STUDENTS)
    results = lake.read(SILVER, MUNICIPAL_RESULTS)
    orphans = materialize(successor_evidence(students, results))
    recodings = safe_recodings(orphans, Assessment(sources).municipality_states())

    codes_replaced = lake.replace(REPAIRED, APPLIED_CODES, recodings)
    lake.replace(
        REPAIRED, SILVER_STUDENTS, recode(students, lake.read(REPAIRED, APPLIED_CODES))
    )
    counts = materialize(_counts(lake.read(REPAIRED, SILVER_STUDENTS), orphans))
    metric_columns = [
        gold.MUNICIPAL_RATE,
        "total_alunos",
        "recoded_rows",
        "still_orphan",
    ]
    indicator = gold.municipal_indicator(counts).select(
        *MUNICIPALITY_YEAR, *metric_columns
    )
    lake.replace(REPAIRED, gold.MUNICIPAL_INDICATOR, indicator)

    report = {"codes_replaced": codes_replaced, **_orphan_rows(counts)}
    log.info("Repair: %s", report)
    lake.save_report("repair", report)
    return report


def recode(students: DataFrame, recodings: DataFrame) -> DataFrame:
    """Map municipality codes from `old_code` to `new_code`, keeping any resulting duplicates."""
    code_mapping = recodings.select(F.col("old_code").alias("id_municipio"), "new_code")
    return (
        lookup(students, code_mapping, ["id_municipio"])
        .withColumn(ORIGINAL_CODE, F.col("id_municipio"))
        .withColumn("id_municipio", F.coalesce("new_code", "id_municipio"))
        .drop("new_code")
    )


def _counts(repaired: DataFrame, orphans: DataFrame) -> DataFrame:
    recoded_rows = F.count_if(F.col("id_municipio") != F.col(ORIGINAL_CODE)).alias(
        "recoded_rows"
    )
    counts = gold.literacy_counts(repaired, MUNICIPALITY_YEAR, recoded_rows)
    orphan_flags = orphans.select("orphan_code", F.lit(True)).toDF(
        "id_municipio", "still_orphan"
    )
    return join_on(counts, orphan_flags, ["id_municipio"]).fillna(
        {"still_orphan": False}
    )


def _orphan_rows(counts: DataFrame) -> dict[str, int]:
    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("students"))))

    remaining_orphans = count_rows_where(F.col("still_orphan"))
    totals = counts.agg(
        (remaining_orphans + F.zeroifnull(F.sum("recoded_rows"))).alias(
            "orphan_rows_before"
        ),
        remaining_orphans.alias("orphan_rows_after"),
        count_rows_where(F.isnull("id_municipio")).alias("rows_without_code"),
    )
    return totals.first().asDict()
