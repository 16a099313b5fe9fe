"""Upsert extraction runs into a table with one current record per student and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.history.runs import RUN_COLUMN
from cartilha.operators.cleaning import normalize
from cartilha.operators.combining import run_concurrently
from cartilha.schema import STUDENT_COLUMNS, STUDENT_KEY, schema_of
from cartilha.sources.lake import (
    QUARANTINE,
    SILVER,
    Lake,
    read_or_empty,
    replace_partitions,
)
from cartilha.sources.upserts import SLACK, KeyedTable

CURRENT_STUDENTS_TABLE = "alunos_atuais"
QUARANTINED_STUDENTS_TABLE = "alunos_sem_chave"

_SCHEMA = schema_of(*STUDENT_COLUMNS, RUN_COLUMN)


def get_current_students_table(lake: Lake) -> KeyedTable:
    """Return the merged table, partitioned by year so a run only touches the years it contains."""
    tiebreakers = [
        name for name in STUDENT_COLUMNS if name not in [*STUDENT_KEY, "proficiencia"]
    ]
    order = [
        F.desc(RUN_COLUMN),
        F.desc_nulls_last("proficiencia"),
        *map(F.asc_nulls_last, tiebreakers),
    ]
    path = lake.path(SILVER, CURRENT_STUDENTS_TABLE)
    return KeyedTable(
        lake.spark, path, _SCHEMA, STUDENT_KEY, "ano", prefer=order, slack=SLACK
    )


def read_quarantined_students(lake: Lake) -> DataFrame:
    """Read the rows quarantined for a missing student ID or year."""
    return read_or_empty(
        lake.spark, lake.path(QUARANTINE, QUARANTINED_STUDENTS_TABLE), _SCHEMA
    )


def merge_runs(lake: Lake, runs_df: DataFrame) -> None:
    """Upsert one or more complete runs of raw student rows into the current table.

    Each key gets its entire row from the latest run that contains it. Ties within a run are broken
    by highest score, then by the remaining columns in ascending order, with nulls last. This is a
    total ordering, so the merge is idempotent and runs can be merged in any order.
    """
    normalized_df = normalize(runs_df).select(*_SCHEMA.names)
    has_key = F.col("id_aluno").isNotNull() & F.col("ano").isNotNull()
    null_key_df = (
        normalized_df.filter(~has_key)
        .distinct()
        .withColumn("run", F.unix_micros(RUN_COLUMN))
    )
    quarantine_path = lake.path(QUARANTINE, QUARANTINED_STUDENTS_TABLE)
    jobs = {
        "merge": lambda: get_current_students_table(lake).upsert(
            normalized_df.filter(has_key)
        ),
        "set aside": lambda: replace_partitions(null_key_df, quarantine_path, "run"),
    }
    run_concurrently(lake.spark, jobs)
