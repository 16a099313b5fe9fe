"""Data quality audits for the student microdata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score, is_literate
from cartilha.functions.numbers import percent
from cartilha.operators.cleaning import clean
from cartilha.operators.joins import UNMATCHED, join_on, lookup, mark_matches
from cartilha.operators.ordered import medians
from cartilha.quality.checks import find_duplicate_keys
from cartilha.quality.profiles import differing_columns
from cartilha.schema import CUT_SCORE, MUNICIPALITY_YEAR, STUDENT_KEY
from cartilha.sources.scratch import materialize

# Columns that must be non-null for a student row to be usable.
CRITICAL_COLUMNS = ["id_municipio", "ano", "id_aluno"]


def municipality_matches(students: DataFrame, results: DataFrame) -> DataFrame:
    """Count student rows per municipality key and flag whether the key exists in `results`."""
    row_counts = students.groupBy("id_municipio").agg(F.count("*").alias("row_count"))
    with_match_status = mark_matches(row_counts, results, "id_municipio")
    return with_match_status.select("id_municipio", "match_status", "row_count")


def lookup_losses(
    raw_students: DataFrame,
    dictionary: DataFrame,
    directory: DataFrame,
    coded_columns: Sequence[str],
) -> DataFrame:
    """Find codes and municipality keys with zero or multiple lookup matches during extraction.

    Bronze stores labels instead of codes, so unknown codes cannot be identified downstream.
    """
    join_keys = ["column_name", "raw_value"]
    value_counts = (
        raw_students.unpivot([], ["id_municipio", *coded_columns], *join_keys)
        .dropna()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    labels = dictionary.filter(
        (F.col("id_tabela") == "alunos") & F.col("nome_coluna").isin(*coded_columns)
    )
    municipality_names = directory.select("id_municipio", "nome").distinct()
    lookup_entries = labels.select("nome_coluna", "chave").union(
        municipality_names.select(
            F.lit("id_municipio").alias("nome_coluna"), "id_municipio"
        )
    )
    match_counts = (
        lookup_entries.toDF(*join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("match_count"))
    )

    problem = F.when(F.col("match_count") == 0, "unknown").otherwise("multiplied")
    return (
        join_on(value_counts, match_counts, join_keys)
        .fillna({"match_count": 0})
        .filter(F.col("match_count") != 1)
        .select(*join_keys, problem.alias("problem"), "match_count", "row_count")
    )


def key_conflicts(students: DataFrame) -> DataFrame:
    """Find student-year keys with multiple rows after cleaning and list the conflicting columns.

    `students` does not need to be cleaned first. Only the few rows with duplicate keys are
    cleaned and compared, which avoids shuffling the remaining rows in full.
    """
    non_key_columns = students.drop(*STUDENT_KEY).columns
    duplicate_rows = lookup(
        students, _duplicate_student_keys(students), STUDENT_KEY, "left_semi"
    )
    return (
        clean(materialize(duplicate_rows))
        .groupBy(*STUDENT_KEY)
        .agg(F.count("*").alias("row_count"), differing_columns(non_key_columns))
        .filter(F.col("row_count") > 1)
    )


def with_quarantine_reason(students: DataFrame, results: DataFrame) -> DataFrame:
    """Add a `reason` column with the first check each row fails, or null for valid rows.

    In priority order: 'missing_key', 'orphan' (municipality not in `results`) and 'duplicate_key'.
    All rows with a duplicate student-year key are flagged, since the correct one is unknown.
    """
    with_match_status = mark_matches(students, results, "id_municipio")
    with_duplicate_counts = lookup(
        with_match_status, _duplicate_student_keys(students), STUDENT_KEY
    )
    reason = (
        F.when(F.greatest(*map(F.isnull, CRITICAL_COLUMNS)), "missing_key")
        .when(F.col("match_status") == UNMATCHED, "orphan")
        .when(F.col("_copies").isNotNull(), "duplicate_key")
    )
    return with_duplicate_counts.select(*students.columns, reason.alias("reason"))


def cut_score_disagreements(
    students: DataFrame, cut_score: float = CUT_SCORE
) -> DataFrame:
    """Compute the cut score pass rate and literacy label mismatches per municipality and year."""
    meets_cut_score = F.col("proficiencia") >= cut_score
    return (
        students.filter(has_score())
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(
            F.count("*").alias("scored"),
            F.count_if(meets_cut_score).alias("passing"),
            F.count_if(is_literate() & ~meets_cut_score).alias("label_only"),
            F.count_if(meets_cut_score & ~is_literate()).alias("score_only"),
        )
        .withColumn("rate_by_cut", percent("passing", "scored"))
    )


def score_anomalies(
    students: DataFrame, min_scores: int = 10, threshold: float = 5
) -> DataFrame:
    """Find schools whose year-over-year change in mean score is an outlier.

    `deviation` is the difference from the year's median change, in median absolute deviations
    (MAD). Unlike the standard deviation, MAD is robust to outliers.
    """
    school_years = (
        students.filter(has_score())
        .dropna(subset=["id_escola", "ano"])
        .groupBy("id_escola", "ano")
        .agg(F.count("*").alias("scored"), F.avg("proficiencia").alias("mean_score"))
        .filter(F.col("scored") >= min_scores)
    )
    previous_year_window = (
        Window.partitionBy("id_escola").orderBy("ano").rangeBetween(-1, -1)
    )
    score_change = F.col("mean_score") - F.max("mean_score").over(previous_year_window)
    changes = materialize(
        school_years.withColumn("score_change", score_change).filter(
            F.col("score_change").isNotNull()
        )
    )

    median_by_year = materialize(medians(changes, ["ano"], "score_change"))
    centred = lookup(changes, median_by_year, ["ano"]).select(
        *changes.columns, (F.col("score_change") - F.col("median")).alias("excess")
    )
    mad_by_year = medians(
        centred.withColumn("distance", F.abs("excess")), ["ano"], "distance"
    )
    return (
        lookup(centred, mad_by_year, ["ano"])
        .select(*changes.columns, F.try_divide("excess", "median").alias("deviation"))
        .filter(F.abs("deviation") > threshold)
    )


def _duplicate_student_keys(students: DataFrame) -> DataFrame:
    return find_duplicate_keys(students.dropna(subset=STUDENT_KEY), STUDENT_KEY)
