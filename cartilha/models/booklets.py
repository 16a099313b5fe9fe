"""Estimate test booklet difficulty, controlling for school fixed effects.

Scores are fitted by least squares as a school effect plus a booklet effect. Demeaning within each
school eliminates the school effects. The booklet effects are solved by matrix-free conjugate
gradients, with one pass over the schools per iteration.
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score
from cartilha.models.fitting import CellBatch, pack_groups, sum_by_year
from cartilha.operators.small import collect_small, small_table

# Convergence threshold for each booklet's mean residual, relative to the scale of the scores.
_TOLERANCE = 1e-12


def compute_booklet_means(students_df: DataFrame) -> DataFrame:
    """Return `raw_mean` and `adjusted_mean` (net of school effects) per year and booklet.

    If the effects are not identifiable, e.g. for a booklet used by only one school, the solution
    with the minimum row-weighted norm is used.
    """
    keys = ["ano", "id_escola", "caderno"]
    schools_df = pack_groups(
        students_df.filter(has_score())
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("scored"), F.sum("proficiencia").alias("points")),
        "id_escola",
    )
    residual = F.col("points") - F.col("scored") * F.col("school_mean")
    school_score_sum, school_score_count = (
        F.aggregate(F.col("cells")[name], F.lit(0.0), lambda acc, x: acc + x)
        for name in ("points", "scored")
    )
    booklets_df = (
        schools_df.withColumn("school_mean", school_score_sum / school_score_count)
        .select("ano", "school_mean", F.inline("cells"))
        .groupBy("ano", "caderno")
        .agg(F.sum("scored"), F.sum("points"), F.sum(residual))
    )
    fits = {
        year: _Fit.start(list(rows))
        for year, rows in groupby(
            sorted(collect_small(booklets_df, "booklets")), lambda row: row.ano
        )
    }
    while unconverged := {year: fit for year, fit in fits.items() if not fit.is_done()}:
        directions = {
            year: (fit.booklets, fit.direction) for year, fit in unconverged.items()
        }
        for year, matvec in sum_by_year(
            schools_df, _within_school_totals, directions
        ).items():
            unconverged[year].step(matvec)

    rows = [(year, *booklet) for year, fit in fits.items() for booklet in fit.results()]
    schema = (
        "ano long, caderno string, scored long, raw_mean double, adjusted_mean double"
    )
    return small_table(students_df.sparkSession, rows, schema)


@dataclass
class _Fit:
    """Conjugate gradient solver state for one year.

    Starting at 0 and preconditioning by the booklet row counts makes the solver converge to the
    solution with the minimum row-weighted norm.
    """

    booklets: list[str]
    scored: np.ndarray
    points: np.ndarray
    residual: np.ndarray
    direction: np.ndarray
    effects: np.ndarray
    steps: int = 0

    @classmethod
    def start(cls, rows: list) -> "_Fit":
        _, booklets, *sums = zip(*rows)
        counts, score_sums, residual = map(np.array, sums)
        return cls(
            list(booklets),
            counts,
            score_sums,
            residual,
            residual / counts,
            np.zeros(len(rows)),
        )

    def is_done(self) -> bool:
        scale = max(1.0, np.abs(self.points / self.scored).max())
        return np.abs(self.residual / self.scored).max() <= _TOLERANCE * scale

    def step(self, matvec: np.ndarray) -> None:
        self.steps += 1
        if self.steps > 10 * len(self.booklets):
            raise ArithmeticError("The booklet effects did not converge.")
        residual_norm_sq = self.residual @ (self.residual / self.scored)
        step_size = residual_norm_sq / (self.direction @ matvec)
        self.effects = self.effects + step_size * self.direction
        self.residual = self.residual - step_size * matvec
        mean_residual = self.residual / self.scored
        self.direction = (
            mean_residual
            + (self.residual @ mean_residual) / residual_norm_sq * self.direction
        )

    def results(self) -> zip:
        adjusted_means = self.points.sum() / self.scored.sum() + self.effects
        return zip(
            self.booklets, self.scored, self.points / self.scored, adjusted_means
        )


def _within_school_totals(
    cells: CellBatch, parameters: tuple[list[str], np.ndarray]
) -> np.ndarray:
    """Demean the given effects within each school and return their row-weighted sum per booklet."""
    booklets, effects = parameters
    booklet_idx = cells.positions("caderno", booklets)
    counts = cells["scored"]
    school_means = cells.group_sums(counts * effects[booklet_idx]) / cells.group_sums(
        counts
    )
    demeaned = counts * (effects[booklet_idx] - school_means[cells.group])
    return np.bincount(booklet_idx, demeaned, minlength=len(booklets))
