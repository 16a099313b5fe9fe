"""Score text quality with a Bradley-Terry model and filter the corpus at a score quantile.

A text's merit (raw score) is a weighted sum of language-independent features. The probability that
one text is preferred to another is the logistic function of their merit difference, so the weights
are fitted by logistic regression, without an intercept, on the feature differences of preference
pairs. Merit only ranks texts. The threshold is chosen separately, as a quantile of the whole corpus.
"""

import math
import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm import arrays
from cartilha.llm.arrays import (
    GAP,
    PART,
    CodePointBatch,
    Sparse,
    WordBatch,
    offsets_to_segment_ids,
    reduce_segments,
)
from cartilha.llm.tasks import apply_text_udf, sum_over_batches, apply_with_temp_column
from cartilha.llm.training import (
    select_binary_labels,
    sample_labelled_examples,
    logistic_loss_and_derivatives,
    minimize_logistic,
)
from cartilha.operators.ordered import running_sum
from cartilha.operators.small import collect_small
from cartilha.sources.scratch import materialize

# Score assigned to a text whose merit equals the model's threshold.
PASS_THRESHOLD = 0.7

# ASCII punctuation and newlines are counted individually; other characters by Unicode category.
_CHARACTER_CLASSES = [
    *string.punctuation,
    "\n",
    "Lu",
    "L",
    "M",
    "N",
    "P",
    "S",
    "Z",
    "C",
]
_MAX_WORD_LENGTH = 16
NUM_FEATURES = len(_CHARACTER_CLASSES) + _MAX_WORD_LENGTH + 8

# Merit is quantized to this many bins per unit, so the histogram of any corpus is small and exact.
_MERIT_QUANTIZATION_SCALE = 256
_QUANTILE_LEVELS = np.linspace(0, 1, 10_001)


@dataclass(frozen=True)
class QualityModel:
    """Feature `weights` and a merit threshold (`cut`) rejecting `reject_share` of the fitted corpus."""

    weights: np.ndarray
    cut: float
    reject_share: float


def fit_preferences(pairs: DataFrame, l2_penalty: float = 1.0) -> np.ndarray:
    """Fit feature weights on any number of rows with `preferred` and `rejected` texts.

    Pairs with a null or blank text are dropped. If there are no pairs, all weights are 0.
    """
    feature_cols = [
        _build_feature_column(name).alias(name) for name in ("preferred", "rejected")
    ]
    return _fit_pairwise_logistic(
        materialize(pairs.select(*feature_cols)).dropna(), l2_penalty
    )


def fit_quantile_threshold(
    docs: DataFrame, weights: np.ndarray, reject_share: float
) -> QualityModel:
    """Return a model that rejects `reject_share` of non-blank texts. Ties at the threshold pass."""
    if not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must be from 0 to 1.")
    (threshold,) = _compute_quantile_thresholds(docs, weights, np.array([reject_share]))
    return QualityModel(weights, float(threshold), reject_share)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 10_000,
    pairs_per_example: int = 4,
    l2_penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on up to `max_examples` documents labelled 1 (good) or 0.

    Examples come from `sample_labelled_examples`, and each is paired with `pairs_per_example`
    examples of the opposite label. The threshold is the quantile of `docs` that misclassifies the
    fewest examples. If either label is missing, no ranking can be learned and every non-blank text
    passes.
    """
    sample_df = sample_labelled_examples(
        docs, select_binary_labels(labels, label_col), "mark", max_examples
    )
    is_good = (F.col("label") == "1").alias("is_good")
    examples = materialize(
        sample_df.select("doc_id", is_good, _build_feature_column().alias("x"))
    ).dropna()
    weights = _fit_pairwise_logistic(
        materialize(_build_preference_pairs(examples, pairs_per_example)), l2_penalty
    )

    scored = examples.select(
        "is_good", _compute_merit(F.col("x"), weights).alias("merit")
    ).toArrow()
    merits = scored["merit"].to_numpy()
    good_mask = scored["is_good"].to_numpy()
    thresholds = _compute_quantile_thresholds(docs, weights, _QUANTILE_LEVELS)
    if good_mask.all() or not good_mask.any():
        return QualityModel(weights, float(thresholds[0]), 0.0)
    num_rejected = [
        np.searchsorted(np.sort(merits[mask]), thresholds)
        for mask in (good_mask, ~good_mask)
    ]
    errors = num_rejected[0] - num_rejected[1]
    candidates = np.flatnonzero(errors == errors.min())
    # Among tied thresholds, choose the one closest to their midpoint to maximise the margin.
    best_index = candidates[
        np.argmin(
            abs(
                thresholds[candidates]
                - (thresholds[candidates[0]] + thresholds[candidates[-1]]) / 2
            )
        )
    ]
    return QualityModel(
        weights, float(thresholds[best_index]), float(_QUANTILE_LEVELS[best_index])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `merit`, `score` and `predicted` columns.

    `score` ranges from 0 to 1 and increases with merit. `predicted` is 1 if the score is at least
    PASS_THRESHOLD. A null or blank text has null merit and a score of 0.
    """

    def add_scores(df: DataFrame, merit: Column) -> DataFrame:
        score = _merit_to_score(merit, model)
        predicted = (score >= PASS_THRESHOLD).cast("int")
        return df.withColumns({"merit": merit, "score": score, "predicted": predicted})

    return apply_with_temp_column(
        docs, _compute_merit(_build_feature_column(), model.weights), add_scores
    )


def keep_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to rows that score at least PASS_THRESHOLD; see `score_quality`."""
    merit = _compute_merit(_build_feature_column(), model.weights)
    return apply_with_temp_column(
        docs,
        merit,
        lambda df, merit_col: df.filter(
            _merit_to_score(merit_col, model) >= PASS_THRESHOLD
        ),
    )


def _merit_to_score(merit: Column, model: QualityModel) -> Column:
    log_odds = merit - model.cut + math.log(PASS_THRESHOLD / (1 - PASS_THRESHOLD))
    return F.zeroifnull((1 + F.tanh(log_odds / 2)) / 2)


def _compute_merit(features: Column, weights: np.ndarray) -> Column:
    products = F.zip_with(features, F.lit(weights), lambda x, w: x * w)
    dot_product = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return F.rint(dot_product * _MERIT_QUANTIZATION_SCALE) / _MERIT_QUANTIZATION_SCALE


def _compute_quantile_thresholds(
    docs: DataFrame, weights: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the midpoint of the highest rejected and lowest accepted merit at each quantile."""
    merits_df = docs.select(
        _compute_merit(_build_feature_column(), weights).alias("merit")
    )
    histogram = collect_small(merits_df.groupBy("merit").count(), "steps of merit")
    bins = sorted(tuple(row) for row in histogram if row.merit is not None) or [
        (0.0, 1)
    ]
    values, counts = np.array(bins).T
    bin_edges = np.concatenate(
        [values[:1] - 1, (values[:-1] + values[1:]) / 2, values[-1:] + 1]
    )
    return bin_edges[
        np.searchsorted(np.cumsum(counts), np.rint(levels * counts.sum()), "right")
    ]


def _build_preference_pairs(examples: DataFrame, pairs_per_example: int) -> DataFrame:
    """Build (`preferred`, `rejected`) feature pairs by hash-sampling from the opposite label."""
    indexed_df = materialize(running_sum(examples, ["is_good"], ["doc_id"], F.lit(1)))
    label_counts = dict(indexed_df.groupBy("is_good").count().collect())
    is_good = F.col("is_good")
    num_opposite = F.when(is_good, label_counts.get(False, 1)).otherwise(
        label_counts.get(True, 1)
    )
    pair_index = F.explode(F.sequence(F.lit(1), F.lit(pairs_per_example)))
    anchors_df = indexed_df.withColumn("turn", pair_index).select(
        F.col("x").alias("challenger"),
        (~is_good).alias("is_good"),
        (F.pmod(F.xxhash64("doc_id", "turn"), num_opposite) + 1).alias("running"),
    )
    return anchors_df.join(indexed_df, ["is_good", "running"]).select(
        F.when(is_good, F.col("x")).otherwise(F.col("challenger")).alias("preferred"),
        F.when(is_good, F.col("challenger")).otherwise(F.col("x")).alias("rejected"),
    )


def _fit_pairwise_logistic(pairs: DataFrame, l2_penalty: float) -> np.ndarray:
    """Fit the weights, aggregating the loss and its derivatives in one Spark pass per iteration."""

    def evaluate_objective(weights: np.ndarray) -> np.ndarray:
        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            diffs = arrays.list_array_to_matrix(
                batch["preferred"]
            ) - arrays.list_array_to_matrix(batch["rejected"])
            return logistic_loss_and_derivatives(diffs, np.ones(len(diffs)), weights)

        return sum_over_batches(
            pairs, aggregate_batch, 1 + NUM_FEATURES + NUM_FEATURES**2
        )

    return minimize_logistic(evaluate_objective, NUM_FEATURES, l2_penalty)


def _build_feature_column(text_col: str = "text") -> Column:
    def featurize_batch(texts: pa.Array) -> dict:
        features, is_blank = extract_text_features(texts)
        row_indices = pa.array(np.arange(len(texts)), mask=is_blank)
        return {"features": arrays.matrix_to_list_array(features).take(row_indices)}

    return apply_text_udf(featurize_batch, "features array<double>", text_col)[
        "features"
    ]


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return NUM_FEATURES features in [0, 1] for each text, and a mask of blank texts.

    The features cover character class and word length frequencies, word and line repetition, and
    inverse text length. A square root transform gives low frequencies more weight.
    """
    characters = CodePointBatch(texts)
    words = WordBatch(
        characters, lambda character: GAP if character.isspace() else PART
    )
    lines = WordBatch(characters, lambda character: GAP if character == "\n" else PART)
    length_bins = np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1
    histograms = [
        _normalized_histograms(
            offsets_to_segment_ids(characters.offsets),
            characters.mapped(_kind),
            len(texts),
            len(_CHARACTER_CLASSES),
        ),
        _normalized_histograms(words.rows, length_bins, len(texts), _MAX_WORD_LENGTH),
    ]
    features = [
        *map(np.sqrt, histograms),
        *_repetition_features(words),
        *_repetition_features(lines),
    ]
    return np.column_stack(features), words.counts == 0


def _normalized_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, num_rows: int, num_bins: int
) -> np.ndarray:
    counts = np.bincount(
        row_indices * num_bins + bin_indices, minlength=num_rows * num_bins
    ).reshape(num_rows, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_features(units: WordBatch) -> list[np.ndarray]:
    """Compute repetition features over each text's units (words or lines).

    Returns the fractions of units that repeat any earlier unit, the most frequent unit and the
    preceding unit, followed by the reciprocal of the unit count.
    """
    counts = Sparse.counting(units.rows, units.ids, len(units.counts))
    repeats_prev = (np.diff(units.ids, prepend=-1) == 0) & (
        np.diff(units.rows, prepend=-1) == 0
    )
    numerators = [
        units.counts - np.diff(counts.offsets),
        reduce_segments(counts.values - 1, counts.offsets, np.maximum),
        reduce_segments(repeats_prev, units.offsets),
        1,
    ]
    return [count / np.maximum(units.counts, 1) for count in numerators]


def _kind(character: str) -> int:
    if character in string.punctuation or character == "\n":
        return _CHARACTER_CLASSES.index(character)
    category = unicodedata.category(character)
    return _CHARACTER_CLASSES.index(
        category if category in _CHARACTER_CLASSES else category[0]
    )
