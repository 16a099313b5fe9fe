"""Decompose score variance into municipality, school and student components.

A score is modelled as the yearly mean plus independent normal random effects for municipality,
school and student. Each school's size, mean and sum of squares are sufficient statistics. The
yearly mean and student variance are profiled out of the likelihood, leaving an optimisation over
the ratios of the other two variances to the student variance.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.literacy import has_score
from cartilha.functions.numbers import finite
from cartilha.models.fitting import CellBatch, minimize, pack_groups, sum_by_year
from cartilha.operators.small import collect_small, small_table
from cartilha.schema import CUT_SCORE
from cartilha.sources.scratch import materialize

SCHOOL_KEYS = ["ano", "id_municipio", "id_escola"]

# Variance ratios are parameterised as sinh(x)^2, which can reach 0 and leaves x unconstrained. A
# grid search picks the initial point because small datasets can have several local optima.
_GRID = np.array(
    list(product([0.02, 0.1, 0.2, 0.3, 0.45, 0.7, 1.2, 2.5, 5.0], repeat=2))
)
# Step sizes for the gradient (complex step, to avoid cancellation) and Hessian (finite difference).
_COMPLEX_STEP = 1e-20
_FINITE_DIFFERENCE_STEP = 1e-6


def compute_school_statistics(students_df: DataFrame) -> DataFrame:
    """Compute student counts, mean score and sum of squared deviations per school-year."""
    score = finite("proficiencia")
    # Force exactly 0 for identical scores; merging partial variances can introduce rounding error.
    variance = F.when(F.min(score) < F.max(score), F.var_pop(score)).otherwise(0.0)
    return students_df.groupBy(*SCHOOL_KEYS).agg(
        F.count("*").alias("students"),
        F.count(score).alias("scored"),
        F.count_if(score >= CUT_SCORE).alias("passing"),
        F.avg(score).alias("mean"),
        (variance * F.count(score)).alias("squares"),
    )


def estimate_variance_components(students_df: DataFrame) -> DataFrame:
    """Return each year's maximum-likelihood mean and three variances, or nulls if unidentifiable."""
    return fit_variances(
        materialize(compute_school_statistics(students_df.filter(has_score())))
    )


def fit_variances(school_stats_df: DataFrame) -> DataFrame:
    """Like `estimate_variance_components`, but from materialized `compute_school_statistics` output."""
    # Schools of equal size have the same weight in the likelihood, so aggregate them. Distinct sizes
    # sum to at most n in a municipality of n students, so it has at most sqrt(2n) cells.
    by_size_df = (
        school_stats_df.dropna()
        .groupBy("ano", "id_municipio", F.col("scored").alias("size"))
        .agg(
            F.count("*").alias("schools"),
            F.avg("mean").alias("mean"),
            F.var_pop("mean").alias("spread"),
            F.sum("squares").alias("squares"),
        )
    )
    municipalities_df = pack_groups(by_size_df, "id_municipio")
    num_scored = F.col("cell.size") * F.col("cell.schools")
    totals_df = (
        municipalities_df.select("ano", F.posexplode("cells").alias("position", "cell"))
        .groupBy("ano")
        .agg(
            F.sum(num_scored).alias("scored"),
            F.sum("cell.schools").alias("schools"),
            F.count_if(F.col("position") == 0).alias("municipalities"),
            (F.sum(num_scored * F.col("cell.mean")) / F.sum(num_scored)).alias("mean"),
            F.sum("cell.squares").alias("squares"),
        )
    )
    stats_by_year = {stats.ano: stats for stats in collect_small(totals_df, "years")}
    identifiable = {
        year: stats
        for year, stats in stats_by_year.items()
        if stats.scored > stats.schools > stats.municipalities > 1 and stats.squares > 0
    }
    estimates = (
        _maximize_likelihood(municipalities_df, identifiable) if identifiable else {}
    )
    return small_table(
        school_stats_df.sparkSession,
        [
            (*stats[:4], *estimates.get(year, [None] * 4))
            for year, stats in stats_by_year.items()
        ],
        "ano long, scored long, schools long, municipalities long, model_mean double, "
        "municipality_variance double, school_variance double, student_variance double",
    )


def _maximize_likelihood(
    municipalities_df: DataFrame, stats_by_year: dict[int, Row]
) -> dict[int, list]:
    def profile_likelihood(points: dict[int, np.ndarray]) -> dict[int, tuple]:
        parameters = {
            year: (stats_by_year[year].mean, np.sinh(x + 0j) ** 2)
            for year, x in points.items()
        }
        sums = sum_by_year(municipalities_df, _likelihood_sums, parameters)
        return {
            year: _profile_deviance(
                stats_by_year[year], sums[year].view(complex).reshape(-1, 4)
            )
            for year in sums
        }

    def compute_derivatives(points: dict[int, np.ndarray]) -> dict:
        perturbations = [
            real + imaginary
            for real in (np.zeros(2), *_FINITE_DIFFERENCE_STEP * np.eye(2))
            for imaginary in 1j * _COMPLEX_STEP * np.eye(2)
        ]
        derivatives = {}
        for year, (deviance, _, _) in profile_likelihood(
            {k: x + perturbations for k, x in points.items()}
        ).items():
            gradients = deviance.imag.reshape(3, 2) / _COMPLEX_STEP
            hessian = (gradients[1:] - gradients[0]) / _FINITE_DIFFERENCE_STEP
            derivatives[year] = deviance[0].real, gradients[0], hessian
        return derivatives

    grid_results = profile_likelihood(dict.fromkeys(stats_by_year, _GRID))
    initial_points = {
        year: _GRID[deviance.real.argmin()]
        for year, (deviance, _, _) in grid_results.items()
    }
    solutions = minimize(
        compute_derivatives, initial_points, tolerance=1e-4, longest_step=1.0
    )

    estimates = {}
    for year, (_, mean, variance) in profile_likelihood(
        {k: x[None] for k, x in solutions.items()}
    ).items():
        student_var = variance[0].real
        estimates[year] = [
            mean[0].real,
            *student_var * np.sinh(solutions[year]) ** 2,
            student_var,
        ]
    return estimates


def _likelihood_sums(
    cells: CellBatch, parameters: tuple[float, np.ndarray]
) -> np.ndarray:
    """Compute log det V, 1'W1, 1'Wy and y'Wy for each pair of variance ratios, where W = V^-1.

    y is the school means minus `grand_mean`; V is their covariance in units of student variance.
    """
    grand_mean, candidates = parameters
    size = cells["size"]
    num_schools = cells["schools"]
    mean = cells["mean"] - grand_mean
    moments = num_schools, num_schools * mean, num_schools * (mean**2 + cells["spread"])
    sums = []
    for municipality_ratio, school_ratio in candidates:
        inflation = 1 + size * school_ratio
        weight, first_moment, second_moment = (
            cells.group_sums(m * size / inflation) for m in moments
        )
        shrinkage = 1 / (1 + municipality_ratio * weight)
        sums += [
            np.sum(num_schools * np.log(inflation)) - np.sum(np.log(shrinkage)),
            np.sum(shrinkage * weight),
            np.sum(shrinkage * first_moment),
            np.sum(second_moment - municipality_ratio * shrinkage * first_moment**2),
        ]
    return np.array(sums, dtype=complex).view(float)


def _profile_deviance(
    stats: Row, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate's deviance per score (up to a constant), mean and student variance."""
    log_det, weight, first_moment, second_moment = sums.T
    variance = (stats.squares + second_moment - first_moment**2 / weight) / stats.scored
    return (
        np.log(variance) + log_det / stats.scored,
        stats.mean + first_moment / weight,
        variance,
    )
