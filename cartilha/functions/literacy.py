"""Assessment business rules for literacy status, valid scores, respondents and annual targets."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.functions.numbers import is_finite, nan_to_null
from cartilha.schema import LEVEL_BOUNDS, LITERATE, TARGET_PREFIX


def has_label(column: str, label: str) -> Column:
    """Check whether `column` equals `label`, returning false for nulls."""
    return F.col(column).eqNullSafe(label)


def is_literate() -> Column:
    """Check whether the source labels the student as literate. A missing label gives false."""
    return has_label("alfabetizado", LITERATE)


def has_score() -> Column:
    """Check whether the student has a finite proficiency score."""
    return is_finite("proficiencia")


def is_respondent() -> Column:
    """Check whether the student has a finite score and a finite, positive sampling weight."""
    return has_score() & is_finite("peso_aluno") & (F.col("peso_aluno") > 0)


def score_level() -> Column:
    """Bucket the student's score into a proficiency level from 0 to 8."""
    return sum((F.col("proficiencia") >= bound).cast("int") for bound in LEVEL_BOUNDS)


def get_target_columns(columns: Iterable[str]) -> dict[int, str]:
    """Return a mapping of year to target column name, sorted by year."""
    suffixes = (
        c.removeprefix(TARGET_PREFIX) for c in columns if c.startswith(TARGET_PREFIX)
    )
    return {
        int(year): TARGET_PREFIX + year
        for year in sorted(filter(str.isdecimal, suffixes))
    }


def target_for_row_year(columns: Iterable[str]) -> Column:
    """Return the value of the target column matching the row's `ano`, or null if there is none."""
    columns_by_year = get_target_columns(columns)
    cases = [
        F.when(F.col("ano") == year, F.col(name))
        for year, name in columns_by_year.items()
    ]
    return nan_to_null(F.coalesce(*cases))
