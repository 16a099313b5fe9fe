"""Toxicity scoring with k-nearest neighbours, which are also returned as evidence.

Only a few percent of the words in a toxic text are abusive, so over a full vocabulary its nearest
neighbours would just share its topic. The TF-IDF vectors are therefore restricted to the words and
stems that a likelihood-ratio test associates with toxic examples, plus a total word count feature
so that density matters. Cosine similarities in that space are exact. Each neighbour's vote is
weighted by its similarity divided by its distance, and Platt scaling, fitted on leave-one-out
votes, converts the vote into a probability.
"""

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm import arrays, training
from cartilha.llm.arrays import (
    GAP,
    PART,
    SPARSE_SCHEMA,
    CodePointBatch,
    Sparse,
    WordBatch,
)
from cartilha.llm.block_max import BlockMaxIndex
from cartilha.llm.copies import flag_duplicates
from cartilha.llm.tasks import (
    CHUNK_ROWS,
    broadcast,
    apply_text_udf,
    iter_text_chunks,
    sum_over_batches,
    sanitize_text,
    with_struct_fields,
)
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize

# Prefixes of these lengths also count as stems, since a word's inflections tend to share them.
_STEM_LENGTHS = (3, 5, 7)
# Critical value of the likelihood-ratio statistic at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
# Added to each distance so that an exact duplicate doesn't get infinite weight.
_MIN_DISTANCE = 0.05

_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"
)


@dataclass(frozen=True)
class Vectorizer:
    """TF-IDF vectorizer over `terms`. `idf` has an extra final entry for the total word count."""

    terms: list[str]
    idf: np.ndarray

    def counts(self, texts: pa.Array) -> Sparse:
        """Return the term frequencies of each text."""
        words, forms = _tokenize_and_stem(texts)
        vocabulary = pa.array(self.terms, pa.string())
        catch_all_ids = pa.repeat(len(vocabulary), len(words.vocabulary))
        return _count_terms(
            words, [*(pc.index_in(form, vocabulary) for form in forms), catch_all_ids]
        )

    def vectors(self, texts: pa.Array) -> Sparse:
        """Return L2-normalized vectors of (1 + ln count) * idf."""
        counts = self.counts(texts)
        weights = (1 + np.log(counts.values)) * self.idf[counts.columns]
        norms = np.sqrt(arrays.reduce_segments(weights**2, counts.offsets))
        return counts._replace(
            values=weights / norms[arrays.offsets_to_segment_ids(counts.offsets)]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples, with the slope and intercept that convert a vote to log-odds."""

    vectorizer: Vectorizer
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def votes(self, indices: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return each text's weighted fraction of toxic votes.

        Adding one to the denominator limits the influence of distant neighbours.
        """
        weights = cosines / (1 - cosines + _MIN_DISTANCE)
        is_toxic = np.append(self.is_toxic, False)[np.where(cosines > 0, indices, -1)]
        return (weights * is_toxic).sum(axis=1) / (weights.sum(axis=1) + 1)

    def score(self, texts: pa.Array) -> dict:
        """Compute the `score_toxicity` columns for a batch of texts."""
        indices, cosines = self.index.nearest(
            self.vectorizer.vectors(texts), self.neighbours
        )
        is_match = cosines > 0
        evidence = pa.StructArray.from_arrays(
            [
                self.doc_ids[indices[is_match]],
                self.is_toxic[indices[is_match]],
                cosines[is_match],
            ],
            ["doc_id", "toxic", "cosine"],
        )
        slope, intercept = self.calibration
        return {
            "score": training.sigmoid(slope * self.votes(indices, cosines) + intercept),
            "evidence": arrays.to_list_array(
                arrays.counts_to_offsets(is_match.sum(axis=1)), evidence
            ),
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 16_000,
    num_neighbours: int = 15,
) -> ToxicityModel:
    """Index up to `max_examples` documents labelled 1 (toxic) or 0; see `sample_labelled_examples`.

    Document frequencies are computed over all of `docs`, and scores are calibrated to the toxic
    base rate of all labelled texts. If there are no toxic examples, every text scores 0.

    Exact and near duplicates with the same label count once throughout. Otherwise a heavily
    duplicated text would displace other examples, making its ordinary words look toxic and its
    abusive words look common.
    """
    flagged = flag_duplicates(docs, training.select_binary_labels(labels, label_col))
    deduplicated_labels = flagged.filter("NOT is_copy")
    duplicate_ids = flagged.filter("is_copy").select("doc_id")
    deduplicated_docs = lookup(
        docs.select("doc_id", "text"), duplicate_ids, ["doc_id"], "left_anti"
    )
    sample = training.sample_labelled_examples(
        docs, deduplicated_labels, "mark", max_examples
    )
    examples = sample.select("doc_id", "text", (F.col("label") == "1").alias("toxic"))
    vectorizer = _fit_idf(_select_significant_terms(examples), deduplicated_docs)

    vectorizer_bc = broadcast(docs.sparkSession, vectorizer)
    vector = apply_text_udf(
        lambda texts: vectorizer_bc.value.vectors(texts).as_lists(), SPARSE_SCHEMA
    )
    # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
    top_term = F.array_max(F.arrays_zip("values", "columns"))
    sort_columns = {"term": top_term["columns"], "peak": top_term["values"]}
    sort_keys = [("term", "ascending"), ("peak", "descending"), ("doc_id", "ascending")]
    table = (
        with_struct_fields(examples, vector)
        .withColumns(sort_columns)
        .drop("text")
        .toArrow()
        .sort_by(sort_keys)
    )

    vectors = Sparse.from_lists(table)
    is_toxic = table["toxic"].to_numpy()
    index = BlockMaxIndex(vectors, len(vectorizer.idf))
    doc_ids = table["doc_id"].to_numpy()
    zero_score_calibration = np.array([0.0, -np.inf])
    model = ToxicityModel(
        vectorizer, index, doc_ids, is_toxic, num_neighbours, zero_score_calibration
    )
    if not is_toxic.any():
        return model
    label_counts = dict(deduplicated_labels.groupBy("mark").count().collect())
    return replace(model, calibration=_fit_calibration(model, vectors, label_counts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and its nearest examples as `evidence`.

    A text that is null or has no words gets no evidence and the score for zero toxic votes.
    Ties between neighbours are broken deterministically, so identical texts get identical results.
    """
    model_bc = broadcast(docs.sparkSession, model)
    return with_struct_fields(
        docs, apply_text_udf(lambda texts: model_bc.value.score(texts), _RESULT_SCHEMA)
    )


def _select_significant_terms(examples: DataFrame) -> list[str]:
    """Return terms significantly overrepresented in toxic examples, most significant first."""

    def extract_distinct_terms(texts: pa.Array) -> dict:
        words, forms = _tokenize_and_stem(texts)
        vocabulary = pa.concat_arrays(forms).drop_null().unique()
        term_counts = _count_terms(
            words, [pc.index_in(form, vocabulary) for form in forms]
        )
        return {
            "terms": arrays.to_list_array(
                term_counts.offsets, vocabulary.take(term_counts.columns)
            )
        }

    terms = F.explode(
        apply_text_udf(extract_distinct_terms, "terms array<string>")["terms"]
    ).alias("term")
    counts = materialize(
        examples.select("toxic", terms)
        .groupBy("term")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all"))
    )
    toxic_rate = counts.agg(
        F.zeroifnull(F.try_divide(F.sum("toxic"), F.sum("all")))
    ).first()[0]
    toxic, total = F.col("toxic"), F.col("all")

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return F.zeroifnull(2 * observed * F.log(F.try_divide(observed, expected)))

    g_statistic = compute_g_term(toxic, total * toxic_rate) + compute_g_term(
        total - toxic, total * (1 - toxic_rate)
    )
    significant_terms = counts.filter(
        (toxic > total * toxic_rate) & (g_statistic > _SIGNIFICANCE_THRESHOLD)
    )
    return [
        row.term
        for row in significant_terms.orderBy(g_statistic.desc(), "term").collect()
    ]


def _fit_idf(terms: list[str], docs: DataFrame) -> Vectorizer:
    num_features = len(terms) + 1
    vectorizer = Vectorizer(terms, np.ones(num_features))
    vectorizer_bc = broadcast(docs.sparkSession, vectorizer)

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        term_ids = [
            vectorizer_bc.value.counts(texts).columns
            for texts in iter_text_chunks(batch["text"])
        ]
        return np.append(
            np.bincount(np.concatenate(term_ids), minlength=num_features), len(batch)
        )

    sums = sum_over_batches(
        docs.select(sanitize_text().alias("text")),
        count_doc_frequencies,
        num_features + 1,
    )
    return replace(vectorizer, idf=1 + np.log((1 + sums[-1]) / (1 + sums[:-1])))


def _fit_calibration(
    model: ToxicityModel, vectors: Sparse, label_counts: dict[int, int]
) -> np.ndarray:
    """Fit Platt scaling on leave-one-out votes, then correct the intercept for class balancing."""
    votes = np.zeros(len(model.is_toxic))
    for batch_indices in np.array_split(
        np.arange(len(votes)), len(votes) // CHUNK_ROWS + 1
    ):
        indices, cosines = model.index.nearest(
            vectors.take(batch_indices), model.neighbours + 1
        )
        is_self = (indices == batch_indices[:, None]) & (cosines > 0)
        is_self[:, -1] |= ~is_self.any(axis=1)
        votes[batch_indices] = model.votes(indices, cosines * ~is_self)
    coefficients = training.fit_platt_scaling(
        np.column_stack([votes, np.ones(len(votes))]), model.is_toxic
    )
    sample_odds = (model.is_toxic.sum() + 1) / ((~model.is_toxic).sum() + 1)
    return coefficients + [
        0,
        np.log((label_counts[1] + 1) / (label_counts.get(0, 0) + 1) / sample_odds),
    ]


def _tokenize_and_stem(texts: pa.Array) -> tuple[WordBatch, list[pa.Array]]:
    """Return the words, and each distinct word's full form and stems (null if it is too short)."""

    def classify_character(character: str) -> int:
        return PART if unicodedata.category(character)[0] in "LMN" else GAP

    words = WordBatch(CodePointBatch(pc.utf8_lower(texts)), classify_character)
    vocabulary = pa.array(words.vocabulary, pa.string())
    forms = [vocabulary]
    lengths = pc.utf8_length(vocabulary)
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), "-", ""
        )
        forms.append(pc.if_else(pc.greater(lengths, stem_length), stems, None))
    return words, forms


def _count_terms(words: WordBatch, term_mappings: list[pa.Array]) -> Sparse:
    """Count terms per text. Each mapping assigns every distinct word a term id, or null."""
    term_ids = np.array(
        [mapping.fill_null(-1).to_numpy() for mapping in term_mappings], np.int32
    )
    form_idx, word_idx = np.nonzero((term_ids >= 0)[:, words.ids])
    return Sparse.counting(
        words.rows[word_idx], term_ids[form_idx, words.ids[word_idx]], len(words.counts)
    )
