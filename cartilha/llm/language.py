"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
Each pair of closely related languages therefore gets a dedicated SVM, which can focus on the
features that distinguish them. Each SVM is trained in its own task by dual coordinate descent
(Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008).
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    SPARSE_SCHEMA,
    CodePointBatch,
    Sparse,
    offsets_to_segment_ids,
    reduce_segments,
)
from cartilha.llm.tasks import (
    MODEL_LIMIT_BYTES,
    broadcast,
    apply_text_udf,
    with_struct_fields,
)
from cartilha.llm.training import (
    sample_labelled_examples,
    fit_platt_scaling,
    sigmoid,
    uniform_draw,
)
from cartilha.operators.small import small_table

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_BUCKET_BITS = 16
_MAX_NGRAM_SIZE = 3
_SPACE = ord(" ")
# Key of the top-level classifier, which predicts the family. The others are keyed by family name.
_ROOT_KEY = ""


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per class pair in `players`. Each `weights` row gives the first class's log-odds."""

    players: list[str]
    weights: np.ndarray

    def play(self, features: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and its lowest pairwise probability, the tiebreaker."""
        log_odds = features.times(self.weights)
        shape = (len(log_odds), len(self.players))
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for pair_id, pair in enumerate(combinations(range(len(self.players)), 2)):
            for class_idx, margin in zip(
                pair, (log_odds[:, pair_id], -log_odds[:, pair_id])
            ):
                votes[:, class_idx] += margin > 0
                min_margins[:, class_idx] = np.minimum(
                    min_margins[:, class_idx], margin
                )
        probs = sigmoid(min_margins)
        pred_idx = np.argmax(votes + probs / 2, axis=1)
        return (
            np.array(self.players, object)[pred_idx],
            probs[np.arange(len(pred_idx)), pred_idx],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A top-level classifier plus one per family. Empty if there was no usable training data."""

    tournaments: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the `identify_languages` output columns for a batch of texts."""
        families = np.full(len(texts), None, object)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.tournaments:
            features = _extract_ngram_features(texts)
            rows = np.flatnonzero(np.diff(features.offsets))
            families[rows], scores[rows] = self.tournaments[_ROOT_KEY].play(
                features.take(rows)
            )
            for family in set(families[rows]):
                rows = np.flatnonzero(families == family)
                languages[rows], language_probs = self.tournaments[family].play(
                    features.take(rows)
                )
                scores[rows] *= language_probs
        return {"lang_pred": languages, "score": scores, "family": families}


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 8_000,
    cost: float = 10.0,
) -> LanguageModel:
    """Train on the text and `label_col` of up to `max_examples` documents.

    See `sample_labelled_examples` for how documents are sampled. Texts without letters are ignored.
    `cost` is the SVM's C parameter, which trades off training error against margin width.
    """
    sample = sample_labelled_examples(docs, docs, label_col, max_examples)
    examples = sample.filter(F.col("text").rlike(r"\p{L}"))
    counts = dict(examples.groupBy("label").count().collect())
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family: dict[str, list[str]] = {}
    for language in sorted(counts):
        codes_by_family.setdefault(
            family_by_code.get(language, f"({language})"), []
        ).append(language)
    if not codes_by_family:
        return LanguageModel({})

    class_maps = {_ROOT_KEY: codes_by_family} | {
        f: {code: [code] for code in codes} for f, codes in codes_by_family.items()
    }
    svm_weights = _train_pairwise_svms(examples, class_maps, counts, cost)
    return LanguageModel(
        {
            name: OneVsOneClassifier(
                list(class_maps[name]), np.array(svm_weights[name], "f4")
            )
            for name in class_maps
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `family`, and `score`, the probability that both are correct.

    Null texts and texts without letters get `und`, a null family and a score of 0, as do all texts
    if the model is empty. Exact ties are broken alphabetically.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double, family string"
    return with_struct_fields(
        docs, apply_text_udf(lambda texts: broadcast_model.value.predict(texts), schema)
    )


def _train_pairwise_svms(
    examples: DataFrame,
    class_maps: dict[str, dict[str, list[str]]],
    counts: dict[str, int],
    cost: float,
) -> dict[str, list[np.ndarray]]:
    """Fit each classifier's pairwise SVM weights. `class_maps` gives the languages per class."""
    class_pairs = [
        (name, pair)
        for name, classes in class_maps.items()
        for pair in combinations(classes.values(), 2)
    ]
    if len(class_pairs) * 4 << _BUCKET_BITS > MODEL_LIMIT_BYTES:
        raise ValueError(
            f"{len(class_pairs):,} pairs are too many; group the labels into families."
        )
    # Downsample each family to the largest language's example count to bound training set sizes.
    max_count = max(counts.values())
    sampling_plan = [
        (pair_id, language, target, max_count / len(languages) / counts[language])
        for pair_id, (_, pair) in enumerate(class_pairs)
        for target, languages in zip((1.0, -1.0), pair)
        for language in languages
    ]
    schema = "match int, label string, side double, share double"
    training_df = (
        with_struct_fields(
            examples,
            apply_text_udf(
                lambda t: _extract_ngram_features(t).as_lists(), SPARSE_SCHEMA
            ),
        )
        .join(
            F.broadcast(small_table(examples.sparkSession, sampling_plan, schema)),
            "label",
        )
        .filter(uniform_draw("doc_id", "match") < F.col("share"))
        .select(
            "match", "doc_id", "side", "columns", F.col("values").cast("array<float>")
        )
    )

    def train_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        weights = _fit_calibrated_svm(
            Sparse.from_lists(rows), rows["side"].to_numpy(), cost
        )
        return pa.table(
            {"match": rows["match"][:1], "weights": [weights.astype("<f4").tobytes()]}
        )

    weights_df = training_df.groupBy("match").applyInArrow(
        train_pair, "match int, weights binary"
    )
    weights_by_pair = dict(weights_df.collect())
    svm_weights = {name: [] for name in class_maps}
    for pair_id, (name, _) in enumerate(class_pairs):
        svm_weights[name].append(
            np.frombuffer(weights_by_pair.get(pair_id, bytes(4 << _BUCKET_BITS)), "<f4")
        )
    return svm_weights


def _fit_calibrated_svm(
    features: Sparse, targets: np.ndarray, cost: float, tolerance: float = 0.05
):
    """Fit a squared-hinge SVM and apply Platt scaling so that its margins are log-odds."""
    offsets, columns, values = features
    weights = np.zeros(1 << _BUCKET_BITS)
    duals = np.zeros(len(targets))
    diagonal = 1 / (2 * cost)
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > tolerance:
        max_step = 0.0
        for row in rng.permutation(len(targets)):
            row_slice = slice(offsets[row], offsets[row + 1])
            gradient = (
                targets[row] * (weights[columns[row_slice]] @ values[row_slice])
                - 1
                + diagonal * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + diagonal)):
                duals[row] += step
                weights[columns[row_slice]] += step * targets[row] * values[row_slice]
                max_step = max(max_step, abs(step))
    return weights * fit_platt_scaling(features.times([weights]), targets > 0)


def _extract_ngram_features(texts: pa.Array) -> Sparse:
    """Return unit vectors of square-rooted n-gram frequencies, empty for texts without letters."""
    characters = CodePointBatch(texts)
    has_letter = reduce_segments(characters.mapped(str.isalpha), characters.offsets) > 0
    code_points = characters.mapped(_normalize_character, np.uint32)
    rows = offsets_to_segment_ids(characters.offsets)
    keep_mask = has_letter[rows]
    is_space = code_points == _SPACE
    keep_mask[1:] &= ~(is_space[1:] & is_space[:-1] & (rows[1:] == rows[:-1]))
    code_points = code_points[keep_mask]
    rows = rows[keep_mask]

    ngram_rows = []
    buckets = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        in_same_text = rows[shift:] == rows[: len(hashes)]
        ngram_rows.append(rows[shift:][in_same_text])
        buckets.append(hashes[in_same_text] >> (32 - _BUCKET_BITS))
    counts = Sparse.counting(
        np.concatenate(ngram_rows), np.concatenate(buckets), len(texts)
    )
    totals = np.repeat(
        reduce_segments(counts.values, counts.offsets), np.diff(counts.offsets)
    )
    return counts._replace(values=np.sqrt(counts.values / totals))


def _normalize_character(character: str) -> int:
    """Map letters and combining marks to lowercase code points, and anything else to `_SPACE`."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )
