"""Resample a corpus to target domain weights using soft domain assignments.

A classifier assigns document i, with n[i] tokens, a posterior p[i, d] for each domain d. With
sampling rates r[i], the expected token count for that domain is sum(r[i] n[i] p[i, d]). The rates
minimise the squared error between these totals and their targets, normalised by each domain's
current size. They are fitted by accelerated projected gradient descent, starting from uniform rates.

A document's gradient is the dot product of its posterior and a small shared vector. That vector
defines the step, so any task can replay all steps for its own rows. Spark aggregates the totals
once per step, and there is no per-document rate table to lose if an executor fails.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    GAP,
    PART,
    SPARSE_SCHEMA,
    CodePointBatch,
    Sparse,
    WordBatch,
    list_array_to_matrix,
    matrix_to_list_array,
)
from cartilha.llm.tasks import (
    broadcast,
    apply_text_udf,
    unique_column_name,
    sum_over_batches,
    apply_with_temp_column,
    with_struct_fields,
)
from cartilha.llm.training import sample_labelled_examples, uniform_draw
from cartilha.sources.scratch import materialize

_NUM_HASH_BUCKETS = 1 << 16
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainModel:
    """Multinomial naive Bayes over hashed words.

    `log_chances` holds one row of word log probabilities per domain.
    """

    domains: list[str]
    log_chances: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its domain posterior under a uniform prior.

        Words are strongly correlated, so the log-likelihood of n words is divided by sqrt(n).
        """
        counts = _count_hashed_words(texts)
        token_counts = counts.times([np.ones(_NUM_HASH_BUCKETS)])
        logits = counts.times(self.log_chances) / np.sqrt(np.maximum(token_counts, 1))
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return token_counts[:, 0], exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DescentHistory:
    """Gradient descent history used to compute sampling rates from posteriors.

    `start` is the initial rate, and each step is a (momentum, gradient) pair.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sampling rate and its last projected gradient update."""
        previous = lookahead = rates = np.full(len(posteriors), self.start)
        for momentum, gradient in self.steps:
            lookahead = rates + momentum * (rates - previous)
            previous = rates
            rates = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
        return rates, rates - lookahead


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture with current (`present`), `target` and `expected` tokens per domain."""

    model: DomainModel
    descent: DescentHistory
    present: np.ndarray
    target: np.ndarray
    expected: np.ndarray


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = 8_000
) -> DomainModel:
    """Fit a domain classifier on up to `max_examples` documents; see `sample_labelled_examples`."""
    examples = sample_labelled_examples(docs, labels, label_col, max_examples)
    features_df = with_struct_fields(
        examples,
        apply_text_udf(
            lambda texts: _count_hashed_words(texts).as_lists(), SPARSE_SCHEMA
        ),
    )
    exploded_df = features_df.select(
        "label", F.inline(F.arrays_zip("columns", "values"))
    )
    table = (
        exploded_df.groupBy("label", "columns")
        .agg(F.sum("values").alias("count"))
        .toArrow()
    )

    domains, domain_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(domains), _NUM_HASH_BUCKETS))
    counts[domain_indices, table["columns"].to_numpy()] = table["count"].to_numpy()
    # Smooth towards the pooled distribution so that unseen words favour no domain.
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_HASH_BUCKETS)
    probs = (1 - _SMOOTHING) * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return DomainModel(
        domains.tolist(), np.log(probs + _SMOOTHING * pooled_probs).astype("f4")
    )


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
) -> Mixture:
    """Fit non-negative sampling rates over all of `docs`. Tokens are whitespace-delimited words.

    Small domains are upsampled as needed to reach their targets, capped at `max_rate` if given.
    `weights` are relative, and omitted domains get 0. They default to the square roots of the
    current token shares, and `total_tokens` defaults to the current total. Infeasible targets are
    approximated as closely as possible; check `expected` for the resulting totals. Optimisation
    stops when a step changes the rates by less than `tolerance`. If there are no domains or no
    tokens, every rate is 1.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def classify_batch(texts: pa.Array) -> dict:
        token_counts, posteriors = broadcast_model.value.memberships(texts)
        return {"n_tokens": token_counts, "posterior": matrix_to_list_array(posteriors)}

    schema = "n_tokens long, posterior array<double>"
    posteriors_df = materialize(
        docs.select(apply_text_udf(classify_batch, schema).alias("row")).select("row.*")
    )
    current, _ = _compute_descent_totals(
        posteriors_df, DescentHistory(1.0, max_rate), len(model.domains)
    )
    if not current.sum():
        return Mixture(model, DescentHistory(1.0, max_rate), current, current, current)
    shares = (
        np.sqrt(current)
        if weights is None
        else _validate_weights(weights, model.domains)
    )
    target = (
        shares
        / shares.sum()
        * (current.sum() if total_tokens is None else total_tokens)
    )

    descent = DescentHistory(min(target.sum() / current.sum(), max_rate), max_rate)
    previous = expected = current * descent.start
    squared_step_norm = np.inf
    while squared_step_norm > tolerance**2 * current.sum():
        momentum = max(len(descent.steps) - 1, 0) / (len(descent.steps) + 2)
        # Totals are linear in the rates, so the look-ahead totals need no extra pass over the data.
        # Dividing by the current totals bounds the curvature by 1, so a step size of 1 is safe.
        lookahead = expected + momentum * (expected - previous)
        step = (momentum, (lookahead - target) / np.maximum(current, 1))
        descent = replace(descent, steps=(*descent.steps, step))
        previous, (expected, squared_step_norm) = expected, _compute_descent_totals(
            posteriors_df, descent, len(model.domains)
        )
    return Mixture(model, descent, current, target, expected)


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posterior`, the most likely `domain`, the sampling `rate` and `copies`.

    `copies` is the rate stochastically rounded using a hash of the ID and text, so it is unbiased
    and deterministic. Identical rows get the same copy count. A null or empty text has no tokens
    and a uniform posterior, and keeps the initial rate because it contributes to no target. Ties
    between domains are broken alphabetically.
    """
    rates_df = with_struct_fields(docs, _build_rate_column(docs, mixture))
    return rates_df.withColumn("copies", _draw_copy_count(F.col("rate"), seed))


def resample_documents(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Repeat each row by its copy count from `assign_rates`, dropping rows with zero copies."""
    copy_col = unique_column_name(docs, "copy")

    def replicate_rows(df: DataFrame, rate: Column) -> DataFrame:
        return df.withColumn(
            copy_col, F.explode(F.array_repeat(F.lit(0), _draw_copy_count(rate, seed)))
        )

    return apply_with_temp_column(
        docs, _build_rate_column(docs, mixture)["rate"], replicate_rows
    ).drop(copy_col)


def _draw_copy_count(rate: Column, seed: int) -> Column:
    return F.floor(rate + uniform_draw(F.lit(seed), "doc_id", "text")).cast("int")


def _build_rate_column(docs: DataFrame, mixture: Mixture) -> Column:
    broadcast_mixture = broadcast(docs.sparkSession, mixture)

    def compute_rates(texts: pa.Array) -> dict:
        model = broadcast_mixture.value.model
        descent = broadcast_mixture.value.descent
        token_counts, posteriors = model.memberships(texts)
        top_domains = [
            model.domains[row.argmax()] if len(row) else None for row in posteriors
        ]
        return {
            "n_tokens": token_counts,
            "posterior": matrix_to_list_array(posteriors),
            "domain": top_domains,
            "rate": np.where(
                token_counts > 0, descent.replay(posteriors)[0], descent.start
            ),
        }

    return apply_text_udf(
        compute_rates,
        "n_tokens long, posterior array<double>, domain string, rate double",
    )


def _compute_descent_totals(
    posteriors_df: DataFrame, descent: DescentHistory, num_domains: int
) -> tuple[np.ndarray, float]:
    """Return expected tokens per domain and the token-weighted squared norm of the last step."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        token_counts = batch["n_tokens"].to_numpy()
        posteriors = list_array_to_matrix(batch["posterior"])
        rates, deltas = descent.replay(posteriors)
        return np.append((token_counts * rates) @ posteriors, token_counts @ deltas**2)

    totals = sum_over_batches(posteriors_df, aggregate_batch, num_domains + 1)
    return totals[:-1], totals[-1]


def _validate_weights(weights: Mapping[str, float], domains: list[str]) -> np.ndarray:
    if unknown := sorted(set(weights) - set(domains)):
        raise ValueError(f"No example has the domain {', '.join(unknown)}.")
    shares = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if not (np.isfinite(shares).all() and shares.min() >= 0 and shares.sum() > 0):
        raise ValueError(
            "Weights must be finite and not negative, and one must be above 0."
        )
    return shares


def _count_hashed_words(texts: pa.Array) -> Sparse:
    words = WordBatch(
        CodePointBatch(texts), lambda character: GAP if character.isspace() else PART
    )
    return Sparse.counting(
        words.rows, words.mapped(xxhash.xxh32_intdigest) % _NUM_HASH_BUCKETS, len(texts)
    )
