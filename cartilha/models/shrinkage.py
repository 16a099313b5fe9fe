"""Empirical Bayes smoothing of the rates of small schools.

True school rates are assumed to follow a beta distribution, fitted on all schools in the year.
The log-likelihood separates into terms in each school's literate, non-literate and total student
counts, so three histograms are sufficient statistics. These stay small: a histogram covering n
students has at most sqrt(2n) + 1 distinct values.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.operators.joins import lookup
from cartilha.operators.small import collect_small, small_table
from cartilha.plans.gold import literacy_counts
from cartilha.sources.scratch import materialize

# Lower and upper bounds for both parameters of the beta distribution.
LEAST_PARAMETER = 0.01
GREATEST_PARAMETER = 10_000.0

_HISTOGRAM_NAMES = ("literate", "others", "students")


def smoothed_school_rates(students: DataFrame) -> DataFrame:
    """Return counts, the yearly `prior_rate` and posterior `smoothed_rate` per school and year."""
    keys = ["ano", "id_escola"]
    schools = materialize(
        literacy_counts(students.dropna(subset=keys), keys).drop("total_alunos")
    )
    frequencies = (
        schools.withColumn("others", F.col("students") - F.col("literate"))
        .unpivot("ano", list(_HISTOGRAM_NAMES), "kind", "value")
        .groupBy("ano", "kind", "value")
        .count()
    )
    histograms = defaultdict(lambda: defaultdict(list))
    for year, kind, value, count in sorted(
        collect_small(frequencies, "different school sizes")
    ):
        histograms[year][kind].append((value, count))
    priors = [
        (
            year,
            *fit_beta_prior(
                *(np.array(by_kind[kind], dtype=float) for kind in _HISTOGRAM_NAMES)
            ),
        )
        for year, by_kind in histograms.items()
    ]

    a, b = F.col("a"), F.col("b")
    priors = small_table(students.sparkSession, priors, "ano long, a double, b double")
    return lookup(schools, priors, ["ano"]).select(
        *schools.columns,
        percent(a, a + b).alias("prior_rate"),
        percent(F.col("literate") + a, F.col("students") + a + b).alias(
            "smoothed_rate"
        ),
    )


def fit_beta_prior(
    successes: np.ndarray, failures: np.ndarray, trials: np.ndarray
) -> tuple[float, float]:
    """Fit a and b by maximum likelihood from three histograms of (value, school count) rows.

    For a fixed prior strength a + b the log-likelihood is concave in a, so bisection finds the
    optimum. The strength may have several local optima, so it uses a coarse-to-fine grid search.
    The log-likelihood on a grid is integrated from its slope, which stays accurate in flat regions.
    """
    low = 2 * LEAST_PARAMETER
    high = 2 * GREATEST_PARAMETER
    for grid_size in (129, *[17] * 10):
        strength = np.geomspace(low, high, grid_size)
        a = _fit_alpha(strength, successes, failures)
        b = strength - a
        # The two gradients differ only where one parameter is at a bound; use the free one's there.
        gradients = _log_gamma_ratio_derivative(
            successes, a
        ), _log_gamma_ratio_derivative(failures, b)
        near_upper_bound = strength > LEAST_PARAMETER + GREATEST_PARAMETER
        gradient = np.where(
            near_upper_bound, np.minimum(*gradients), np.maximum(*gradients)
        )
        slope = strength * (gradient - _log_gamma_ratio_derivative(trials, strength))
        best_idx = np.argmax(np.cumsum(slope) - slope / 2)
        low = strength[max(best_idx - 1, 0)]
        high = strength[min(best_idx + 1, grid_size - 1)]
    return float(a[best_idx]), float(b[best_idx])


def _fit_alpha(
    strength: np.ndarray, successes: np.ndarray, failures: np.ndarray
) -> np.ndarray:
    low = np.maximum(LEAST_PARAMETER, strength - GREATEST_PARAMETER)
    high = np.minimum(GREATEST_PARAMETER, strength - LEAST_PARAMETER)
    for _ in range(60):
        a = (low + high) / 2
        is_increasing = _log_gamma_ratio_derivative(
            successes, a
        ) > _log_gamma_ratio_derivative(failures, strength - a)
        low = np.where(is_increasing, a, low)
        high = np.where(is_increasing, high, a)
    return (low + high) / 2


def _log_gamma_ratio_derivative(histogram: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the derivative in x of log(gamma(x + value) / gamma(x)), summed over a histogram."""
    values, counts = histogram.T
    digammas = _digamma(x[:, None] + np.append(0, values))
    return (digammas[:, 1:] - digammas[:, :1]) @ counts


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from its asymptotic series at x + 10, where it is accurate to 1e-13."""
    shifted = x + 10
    r = 1 / shifted**2
    series = r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - series
        - (1 / np.add.outer(range(10), x)).sum(axis=0)
    )
