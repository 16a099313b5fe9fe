"""Logistic regression of student literacy on year, state and school network.

Students with the same values for all three factors share a feature vector. Spark therefore
aggregates them into a contingency table whose size is independent of the student count. Fitting
that table is exactly equivalent to fitting the individual rows.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.models.fitting import minimize
from cartilha.operators.joins import join_on
from cartilha.operators.small import collect_small, small_table
from cartilha.plans.gold import literacy_counts
from cartilha.schema import MUNICIPALITY_YEAR

FACTORS = ["ano", "sigla_uf", "rede"]


def estimate_odds_ratios(
    students_df: DataFrame, states_df: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Estimate the `odds_ratio` for the intercept and each factor level, treating null as a level.

    The coefficients minimise the mean log loss plus `l2_penalty` times their sum of squares,
    excluding the intercept. Odds ratios are null if all students have the same outcome.
    """
    counts_df = literacy_counts(students_df, [*MUNICIPALITY_YEAR, "rede"])
    with_state_df = join_on(counts_df, states_df, ["id_municipio"])
    contingency_df = with_state_df.groupBy(
        *[F.col(name).cast("string").alias(name) for name in FACTORS]
    ).agg(F.sum("students").alias("students"), F.sum("literate").alias("literate"))
    cells = sorted(
        collect_small(contingency_df, "combinations of year, state and network"),
        key=repr,
    )

    terms = {("intercept", None): 0}
    term_indices = np.zeros((len(cells), len(FACTORS) + 1), dtype=int)
    for row, cell in zip(term_indices, cells):
        row[1:] = [terms.setdefault((name, cell[name]), len(terms)) for name in FACTORS]
    sizes = np.array([cell.students for cell in cells], dtype=float)
    literate = np.array([cell.literate for cell in cells], dtype=float)

    ratios = [None] * len(terms)
    if 0 < literate.sum() < sizes.sum():
        ratios = np.exp(
            _fit_logistic_regression(
                term_indices,
                sizes / sizes.sum(),
                literate / sizes,
                len(terms),
                l2_penalty,
            )
        )
    totals = _sum_by_term(term_indices, sizes, len(terms)).astype(int)
    return small_table(
        students_df.sparkSession,
        [(*term, total, ratio) for term, total, ratio in zip(terms, totals, ratios)],
        "factor string, factor_value string, students long, odds_ratio double",
    )


def _sum_by_term(
    term_indices: np.ndarray, values: np.ndarray, num_terms: int
) -> np.ndarray:
    """Sum cell values per model term, where `term_indices` lists the terms of each cell."""
    return np.bincount(
        term_indices.ravel(),
        np.repeat(values, term_indices.shape[1]),
        minlength=num_terms,
    )


def _fit_logistic_regression(
    term_indices: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
    num_terms: int,
    l2_penalty: float,
) -> np.ndarray:
    ridge = np.append(0.0, np.full(num_terms - 1, 2 * l2_penalty))
    pair_indices = (
        term_indices[:, :, None] * num_terms + term_indices[:, None, :]
    ).reshape(len(term_indices), -1)

    def compute_derivatives(coefficients: np.ndarray) -> tuple:
        log_odds = coefficients[term_indices].sum(axis=1)
        softplus = np.logaddexp(0, log_odds)
        probs = np.exp(log_odds - softplus)
        loss = weights @ (softplus - targets * log_odds) + ridge @ coefficients**2 / 2
        gradient = (
            _sum_by_term(term_indices, weights * (probs - targets), num_terms)
            + ridge * coefficients
        )
        flat_hessian = _sum_by_term(
            pair_indices, weights * probs * (1 - probs), num_terms**2
        )
        return (
            loss,
            gradient,
            flat_hessian.reshape(num_terms, num_terms) + np.diag(ridge),
        )

    solutions = minimize(
        lambda points: {"all": compute_derivatives(points["all"])},
        {"all": np.zeros(num_terms)},
    )
    return solutions["all"]
