"""Snapshot diffs and SCD Type 2 history for student records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.history.runs import Snapshots
from cartilha.operators.cleaning import normalize
from cartilha.operators.small import nested_literal
from cartilha.schema import STUDENT_KEY
from cartilha.sources.lake import INGESTION_DATE, SILVER, Lake

STUDENT_HISTORY_TABLE = "historico_alunos"


def diff_student_snapshots(snapshots: Snapshots) -> DataFrame:
    """Return the student-year keys 'added', 'removed' or 'changed' between consecutive snapshots.

    Each key is compared by its set of normalized rows, so duplicate rows and formatting
    differences in municipality codes do not count as changes.
    """
    positions = F.col("seen")
    position = F.col("number")
    positions_to_compare = F.array_union(
        positions, F.transform(positions, lambda pos: pos + 1)
    )
    in_previous = F.array_contains(positions, position - 1)
    in_current = F.array_contains(positions, position)
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        _get_row_versions(snapshots)
        .select(
            *STUDENT_KEY, positions, F.explode(positions_to_compare).alias("number")
        )
        .filter(position.between(2, len(snapshots.days)))
        .groupBy(position, *STUDENT_KEY)
        .agg(
            F.count_if(in_previous).alias("rows_before"),
            F.count_if(in_current).alias("rows_after"),
            F.bool_or(in_previous != in_current).alias("differs"),
        )
        .filter("differs")
        .select(
            _snapshot_date_at(snapshots, position).alias(INGESTION_DATE),
            *STUDENT_KEY,
            _snapshot_date_at(snapshots, position - 1).alias("previous_date"),
            change_type.alias("change_type"),
            "rows_before",
            "rows_after",
        )
    )


def build_scd2_history(snapshots: Snapshots) -> DataFrame:
    """Build SCD Type 2 history with one record per distinct normalized row and validity period.

    A period spans consecutive snapshots that contain the row. `valid_from` is its first date.
    `valid_to` is the date of the next snapshot without the row, or null if the row is current.
    """
    versions_df = _get_row_versions(snapshots)
    positions = F.col("seen")
    period_starts = F.filter(
        positions, lambda pos: ~F.array_contains(positions, pos - 1)
    )
    period_ends = F.filter(positions, lambda pos: ~F.array_contains(positions, pos + 1))
    columns = versions_df.drop("seen").columns
    periods = F.inline(F.arrays_zip(period_starts, period_ends)).alias("first", "last")
    return versions_df.select(*columns, periods).select(
        *columns,
        _snapshot_date_at(snapshots, F.col("first")).alias("valid_from"),
        _snapshot_date_at(snapshots, F.col("last") + 1).alias("valid_to"),
    )


def write_history(lake: Lake, snapshots: Snapshots) -> int:
    """Overwrite the Silver history table using `build_scd2_history` and return its row count."""
    return lake.replace(SILVER, STUDENT_HISTORY_TABLE, build_scd2_history(snapshots))


def get_students_as_of(history_df: DataFrame, day: str) -> DataFrame:
    """Return the student records valid on `day` from the output of `build_scd2_history`."""
    is_expired = F.coalesce(F.col("valid_to") <= day, F.lit(False))
    return history_df.filter((F.col("valid_from") <= day) & ~is_expired).drop(
        "valid_from", "valid_to"
    )


def _get_row_versions(snapshots: Snapshots) -> DataFrame:
    """Return the distinct normalized rows with non-null keys and the snapshots that contain them.

    `seen` holds the 1-based snapshot positions. All snapshots are processed in a single shuffle,
    during which the positions are encoded as a bitmap with one bit per date.
    """
    normalized_df = normalize(snapshots.rows).dropna(subset=STUDENT_KEY)
    columns = normalized_df.drop(INGESTION_DATE).columns
    num_snapshots = len(snapshots.days)
    position = F.array_position(_snapshot_dates(snapshots), F.col(INGESTION_DATE))
    bitmap_words = [
        F.expr(
            f"bit_or(if(number div 64 = {word_index}, shiftleft(1L, int(number % 64)), 0L))"
        )
        for word_index in range(num_snapshots // 64 + 1)
    ]
    positions = F.expr(
        f"filter(sequence(0, {num_snapshots}), n -> getbit(bits[int(n div 64)], n % 64) = 1)"
    )
    return (
        normalized_df.withColumn("number", position)
        .groupBy(*columns)
        .agg(F.array(*bitmap_words).alias("bits"))
        .select(*columns, positions.alias("seen"))
    )


def _snapshot_dates(snapshots: Snapshots) -> Column:
    return nested_literal(snapshots.days, "array<string>")


def _snapshot_date_at(snapshots: Snapshots, position: Column) -> Column:
    return F.get(_snapshot_dates(snapshots), position - 1)
