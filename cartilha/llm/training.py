"""Utilities for sampling labelled examples and fitting logistic regression models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tasks import sanitize_text
from cartilha.operators.small import collect_small, nested_literal
from cartilha.sources.scratch import materialize

MAX_LABELS = 1_000
# Cap the sample size because the sampled ids are broadcast.
MAX_EXAMPLES = 1_000_000


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) % `num_folds` equals `fold`. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def uniform_draw(*seed_cols: Column | str) -> Column:
    """Hash `seed_cols` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seed_cols), 11) / float(2**53)


def select_binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `mark` for rows with a binary label (0/1 or false/true)."""
    int_labels_df = labels_df.select(
        "doc_id", F.col(label_col).try_cast("int").alias("mark")
    )
    return int_labels_df.filter("mark IN (0, 1)")


def sample_labelled_examples(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Return a stratified sample of up to `size` rows: `doc_id`, string `label` and full `text`.

    Classes are roughly balanced, with the unused quota of rare classes going to the others. Rows
    are deduplicated by id, keeping the minimum text. Null ids, null labels, ids with conflicting
    labels and blank texts are dropped. Joining a separate labels table shuffles the ids. If
    `labels_df` is `docs_df` itself, only the sampled rows are shuffled.
    """
    if not 0 < size <= MAX_EXAMPLES:
        raise ValueError(f"A sample must have from 1 to {MAX_EXAMPLES:,} examples.")
    doc_labels_df = labels_df.select(
        "doc_id", F.col(label_col).cast("string").alias("label")
    ).dropna()
    ids_df = docs_df.select("doc_id").distinct()
    matched_df = (
        doc_labels_df
        if labels_df is docs_df
        else doc_labels_df.distinct().join(ids_df, "doc_id")
    )
    label_counts_df = matched_df.groupBy("label").agg(F.approx_count_distinct("doc_id"))
    label_counts = dict(collect_small(label_counts_df, "labels", MAX_LABELS))
    # Expected rank of the example within its class under a random ordering.
    rank = (
        uniform_draw("doc_id")
        * nested_literal(label_counts, "map<string, long>")[F.col("label")]
    )
    sampled_df = (
        matched_df.filter(rank < 2 * size + 100)
        .distinct()
        .orderBy(rank, "doc_id")
        .limit(size)
    )
    consistent_labels_df = (
        doc_labels_df.join(
            F.broadcast(sampled_df.select("doc_id")), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
    )
    texts_df = docs_df.select("doc_id", sanitize_text().alias("text"))
    return materialize(
        texts_df.join(
            F.broadcast(consistent_labels_df.select("doc_id", "label")), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.min(F.when(F.col("text").rlike(r"(?U)\S"), F.col("text"))).alias("text"))
        .dropna()
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(x / 2)) / 2


def logistic_loss_and_derivatives(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss, gradient and Hessian as one vector, summable across batches."""
    logits = features @ weights
    probs = sigmoid(logits)
    loss = np.sum(np.logaddexp(0, logits) - targets * logits)
    hessian = (features.T * (probs * (1 - probs))) @ features
    return np.concatenate([[loss], features.T @ (probs - targets), hessian.ravel()])


def minimize_logistic(
    objective_fn: Callable[[np.ndarray], np.ndarray],
    num_features: int,
    l2_penalty: float,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Fit L2-regularised logistic regression weights using Newton's method with step halving.

    `objective_fn` returns `logistic_loss_and_derivatives` summed over all rows. The loss is
    strictly convex, so the loop terminates.
    """
    weights = np.zeros(num_features)
    step = np.zeros(num_features)
    best_loss = np.inf
    while True:
        candidate = weights - step
        sums = objective_fn(candidate)
        loss = sums[0] + l2_penalty * candidate @ candidate / 2
        if not np.isfinite(loss):
            raise ValueError("The features of a logistic model must be finite.")
        if loss > best_loss + tolerance:
            step = step / 2
            continue
        weights, best_loss = candidate, loss
        gradient = sums[1 : num_features + 1] + l2_penalty * weights
        hessian = sums[num_features + 1 :].reshape(
            num_features, num_features
        ) + l2_penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step <= tolerance * (1 + loss):
            return weights - step


def fit_platt_scaling(scores: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights that map the columns of `scores` to calibrated log-odds.

    Targets are smoothed, more strongly for small samples, so separable data has a finite solution.
    """
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    return minimize_logistic(
        lambda w: logistic_loss_and_derivatives(scores, targets, w),
        scores.shape[1],
        1e-3,
    )
