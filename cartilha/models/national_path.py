"""Estimate the national literacy trend from within-municipality changes.

The overall rate also depends on who was assessed, so only changes between a municipality's
consecutive observed years are used. Each pair of years is weighted by its precision, which falls
with its national coverage. Years with low coverage are downweighted rather than dropped.

The trend is a random walk with mean-reverting drift. A short time series cannot identify the scale
of either, so estimates are averaged over a hyperparameter grid, weighted by marginal likelihood.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.numbers import percent
from cartilha.operators.small import collect_small

# Hyperparameter grid: annual volatility and drift in percentage points, drift timescale in years.
SWINGS = (1.0, 2.0, 4.0)
DRIFTS = (1.0, 2.0, 4.0)
MEMORIES = (2.0, 5.0, 15.0)
# Standard deviation, in points, of the change in half of the country around the national change.
REGIONAL_SHOCK_STDDEV = 3.0

_MAX_YEAR_PAIRS = 2_000


def forecast_national_trend(
    history_df: DataFrame,
    years: Sequence[int],
    base_year: int,
    cohort_size: int,
    student_variance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the percentage-point change since `base_year`, and its variance, for each of `years`.

    `history_df` holds `literate` and `students` per municipality and year. `cohort_size` is the
    number of students in a year with full national coverage.
    """
    rows = collect_small(
        _compute_pairwise_changes(history_df), "pairs of years", _MAX_YEAR_PAIRS
    )
    starts, ends, changes, effective_sizes = np.array(rows, float).reshape(-1, 4).T
    # Unobserved regions may not share the observed change, so uncertainty grows with its magnitude.
    coverage = np.minimum(2 * effective_sizes / cohort_size, 1)
    coverage_var = (
        REGIONAL_SHOCK_STDDEV**2 * (1 - coverage) / coverage
        + (changes * (1 - coverage)) ** 2
    )
    noise_var = student_variance / effective_sizes + coverage_var
    observed_periods = (starts, ends)
    target_periods = (np.full(len(years), float(base_year)), np.array(years, float))

    neg_deviances, means, variances = [], [], []
    for hyperparams in product(SWINGS, DRIFTS, MEMORIES):
        observed_cov = _change_covariance(
            observed_periods, observed_periods, *hyperparams
        ) + np.diag(noise_var)
        cross_cov = _change_covariance(observed_periods, target_periods, *hyperparams)
        gains = np.linalg.solve(observed_cov, cross_cov)
        neg_deviances.append(
            -(
                changes @ np.linalg.solve(observed_cov, changes)
                + np.linalg.slogdet(observed_cov)[1]
            )
        )
        means.append(changes @ gains)
        variances.append(
            _change_variance(target_periods[1] - target_periods[0], *hyperparams)
            - (gains * cross_cov).sum(axis=0)
        )

    weights = np.exp((np.array(neg_deviances) - max(neg_deviances)) / 2)
    mean = np.average(means, axis=0, weights=weights)
    return mean, np.average(
        variances + (means - mean) ** 2, axis=0, weights=weights
    ).clip(0)


def _compute_pairwise_changes(history_df: DataFrame) -> DataFrame:
    """Compute the weighted mean rate change and effective sample size for each pair of years."""
    window = Window.partitionBy("id_municipio").orderBy("ano")
    rate = percent("literate", "students")
    changes_df = history_df.select(
        F.lag("ano").over(window).alias("since"),
        "ano",
        (rate - F.lag(rate).over(window)).alias("change"),
        (1 / (1 / F.col("students") + 1 / F.lag("students").over(window))).alias(
            "weight"
        ),
    )
    mean_change = F.expr("sum(weight * change) / sum(weight)")
    return changes_df.dropna().groupBy("since", "ano").agg(mean_change, F.sum("weight"))


def _change_variance(
    lags: np.ndarray, volatility: float, drift: float, timescale: float
) -> np.ndarray:
    """Return the variance of the change in trend over each lag, given in years."""
    scaled_lags = abs(lags) / timescale
    return volatility**2 * abs(lags) + 2 * (drift * timescale) ** 2 * (
        scaled_lags + np.expm1(-scaled_lags)
    )


def _change_covariance(
    left_periods: tuple, right_periods: tuple, *hyperparams: float
) -> np.ndarray:
    """Return the covariance matrix of changes over two sets of periods, each as (starts, ends)."""
    (a, b), (c, d) = left_periods, right_periods
    terms = [(b, c, 1), (a, d, 1), (b, d, -1), (a, c, -1)]
    return (
        sum(
            sign * _change_variance(x[:, None] - y, *hyperparams)
            for x, y, sign in terms
        )
        / 2
    )
