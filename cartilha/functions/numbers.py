"""Numeric expressions for missing values, percentages and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Coefficients of formula 26.2.17 in Abramowitz and Stegun, Handbook of Mathematical Functions.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise count NaN and sort it above every number."""
    return F.nanvl(value, F.lit(None))


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), _to_column(value))


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite, using comparisons that allow Parquet filter pushdown."""
    column = _to_column(value)
    return (column > -math.inf) & (column < math.inf)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is 0."""
    return F.try_divide(100.0 * _to_column(numerator), denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded half-even to two decimals, or null if `denominator` is 0.

    All published rates use this rounding. The order of operations affects the last digit:
    `round`, `bround` and a single multiplication by 10,000 all differ for some counts.
    """
    return F.rint(F.try_divide(numerator, denominator) * 100 * 100) / 100


def point_difference(rate: Column | str, baseline: Column | str) -> Column:
    """Return `rate - baseline` in percentage points, to two decimals with ties away from zero."""
    return F.round(_to_column(rate) - _to_column(baseline), 2)


def clamp_percent(value: Column) -> Column:
    """Clamp the value to [0, 100], preserving nulls."""
    return F.when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)


def normal_density(value: Column | str) -> Column:
    """Evaluate the standard normal probability density function."""
    z = _to_column(value)
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def normal_cdf(value: Column | str) -> Column:
    """Approximate the standard normal CDF to within 1e-7."""
    z = _to_column(value)
    t = 1 / (1 + _TAIL_SCALE * F.abs(z))
    polynomial = F.lit(0.0)
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        polynomial = (polynomial + coefficient) * t
    tail = normal_density(z) * polynomial
    return F.when(z < 0, tail).otherwise(1 - tail)
