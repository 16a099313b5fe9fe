"""Data quality stage: validate the Silver student table and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.combining import run_concurrently
from cartilha.plans.extracts import MUNICIPAL_RESULTS
from cartilha.plans.silver import SILVER_STUDENTS
from cartilha.quality.checks import checks_with_verdicts
from cartilha.quality.students import CRITICAL_COLUMNS, with_quarantine_reason
from cartilha.schema import STUDENT_KEY
from cartilha.sources.lake import QUARANTINE, REPORTS, SILVER, Lake

log = logging.getLogger(__name__)

QUALITY_REPORT = "qualidade"
ACCEPTED_STUDENTS = "alfabetizacao_validado"


def run_quality(lake: Lake) -> DataFrame:
    """Check Silver students for duplicates and critical nulls, then write and return the report.

    Failed checks are only reported; they do not stop the pipeline or modify any data.
    """
    students = lake.read(SILVER, SILVER_STUDENTS)
    report = checks_with_verdicts(
        students, SILVER_STUDENTS, STUDENT_KEY, CRITICAL_COLUMNS
    )
    lake.replace(REPORTS, QUALITY_REPORT, report)
    return lake.read(REPORTS, QUALITY_REPORT)


def run_quarantine(lake: Lake) -> dict[str, int]:
    """Split Silver students into a table of valid rows and a quarantine table with failure reasons.

    Saves and returns a report with the `accepted` and `quarantined` row counts.
    """
    flagged = with_quarantine_reason(
        lake.read(SILVER, SILVER_STUDENTS), lake.read(SILVER, MUNICIPAL_RESULTS)
    )
    accepted = flagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = flagged.filter(F.col("reason").isNotNull())
    jobs = {
        "accepted": lambda: lake.replace(SILVER, ACCEPTED_STUDENTS, accepted),
        "quarantined": lambda: lake.replace(QUARANTINE, SILVER_STUDENTS, rejected),
    }
    report = run_concurrently(lake.spark, jobs)
    log.info("Students: %s", report)
    lake.save_report("quarantine", report)
    return report
