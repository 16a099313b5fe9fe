"""Tests for exact nearest-neighbour search and k-NN toxicity scoring of held-out documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cartilha.llm import toxicity
from cartilha.llm.arrays import Sparse, counts_to_offsets
from cartilha.llm.block_max import BlockMaxIndex
from cartilha.llm.copies import flag_duplicates
from cartilha.llm.training import select_binary_labels
from tests.llm.corpus import (
    INSULTS,
    make_documents_df,
    make_toxic_text,
    make_labels_df,
    prose,
)
from tests.support import assert_rows, collect_rows

# The insults are synthetic test data.
TEXTS = [make_toxic_text(seed) if seed % 5 == 0 else prose(seed) for seed in range(500)]
NUM_LABELLED_DOCS = 300


def to_sparse(matrix: np.ndarray) -> Sparse:
    return Sparse(
        counts_to_offsets((matrix > 0).sum(axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


@pytest.mark.parametrize(
    ("rows", "k", "block_size"), [(300, 5, 8), (300, 20, 7), (3, 5, 128)]
)
def test_top_k_search_matches_brute_force(rows, k, block_size):
    rng = np.random.default_rng(rows + k)
    vectors, queries = (
        rng.random((n, 30)) * (rng.random((n, 30)) < 0.1) for n in (rows, 200)
    )
    indices, scores = BlockMaxIndex(to_sparse(vectors), 30, block_size).nearest(
        to_sparse(queries), k
    )
    dot_products = np.hstack([queries @ vectors.T, np.zeros((200, k))])
    assert scores == pytest.approx(-np.sort(-dot_products)[:, :k])
    assert np.take_along_axis(dot_products, indices, 1)[scores > 0] == pytest.approx(
        scores[scores > 0]
    )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(to_sparse(np.arange(1.0, 101)[:, None]), 1, 10)
    scanned_blocks = []
    score_fn = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda q, blocks: scanned_blocks.extend(blocks) or score_fn(q, blocks),
    )
    indices, _ = index.nearest(to_sparse(np.ones((1, 1))), 12)
    assert indices.tolist() == [list(range(99, 87, -1))] and scanned_blocks == [9, 8]


@pytest.fixture(scope="module")
def fitted(spark):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = make_labels_df(
        spark,
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(NUM_LABELLED_DOCS)],
    )
    model = toxicity.fit_toxicity_model(docs_df, labels_df)
    return model, sorted(
        collect_rows(toxicity.score_toxicity(docs_df, model).drop("text"))
    )


def test_classifies_held_out_toxic_and_clean_documents(fitted):
    model, scored_rows = fitted
    assert set(INSULTS) <= set(model.vectorizer.terms)
    assert all(
        f" {term.rstrip('-')}" in f" {' '.join(INSULTS)}"
        for term in model.vectorizer.terms
    )
    held_out_rows = scored_rows[NUM_LABELLED_DOCS:]
    assert all(
        (score >= 0.7) == (doc_id % 5 == 0) for doc_id, score, _ in held_out_rows
    )
    assert np.mean([score for _, score, _ in held_out_rows]) == pytest.approx(
        0.2, abs=0.02
    )


def test_evidence_has_top_cosine_similarities_using_corpus_wide_idf(fitted):
    model, scored_rows = fitted
    counts = []
    for words in (re.findall(r"\w+", text.lower()) for text in TEXTS):
        stems = [
            f"{word[:size]}-"
            for word in words
            for size in (3, 5, 7)
            if len(word) > size
        ]
        term_counts = Counter([*words, *stems])
        counts.append(
            [len(words), *(term_counts[term] for term in model.vectorizer.terms)]
        )
    idf = 1 + np.log((1 + len(TEXTS)) / (1 + np.count_nonzero(counts, axis=0)))
    vectors = np.array([[n and 1 + math.log(n) for n in row] for row in counts]) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for (_, _, evidence), cosines in zip(
        scored_rows, vectors @ vectors[:NUM_LABELLED_DOCS].T
    ):
        assert [e["cosine"] for e in evidence] == pytest.approx(
            sorted(cosines)[:-16:-1]
        )
        assert all(e["cosine"] == pytest.approx(cosines[e["doc_id"]]) for e in evidence)
        assert all(e["toxic"] == (e["doc_id"] % 5 == 0) for e in evidence)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with synthetic tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words) - 3), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("edits", "max_examples"), [(0, 16_000), (60, 16_000), (1, NUM_LABELLED_DOCS + 1)]
)
def test_training_deduplicates_copies_of_long_toxic_text(spark, edits, max_examples):
    long_text = make_toxic_text(1_000, 2_000)
    texts = TEXTS + [
        replace_random_words(long_text, seed, edits) for seed in range(500)
    ]
    label_rows = [
        (doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(NUM_LABELLED_DOCS)
    ]
    label_rows += [(doc_id, 1, 1) for doc_id in range(len(TEXTS), len(texts))]
    docs_df = make_documents_df(spark, texts)
    model = toxicity.fit_toxicity_model(
        docs_df, make_labels_df(spark, label_rows), max_examples=max_examples
    )
    held_out_df = toxicity.score_toxicity(
        docs_df.filter(docs_df.doc_id.between(NUM_LABELLED_DOCS, 499)), model
    )
    flagged_df = held_out_df.filter("score >= 0.7").select("doc_id")
    assert_rows(
        flagged_df, [(doc_id,) for doc_id in range(NUM_LABELLED_DOCS, len(TEXTS), 5)]
    )
    assert set(INSULTS) <= set(model.vectorizer.terms)
    assert sorted(model.doc_ids) == [*range(NUM_LABELLED_DOCS), len(TEXTS)]


def test_duplicate_is_not_flagged_if_label_differs_or_original_is_not_in_training_set(
    spark,
):
    texts = [prose(1), make_toxic_text(1), prose(1).upper(), *[prose(2)] * 4, " ", None]
    label_rows = [
        (0, 0),
        (1, 1),
        (2, 0),
        (4, 0),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
        (8, 1),
        (None, 1),
    ]
    labels_df = select_binary_labels(
        make_labels_df(spark, [(doc_id, 1, label) for doc_id, label in label_rows]),
        "toxic",
    )
    assert_rows(
        flag_duplicates(make_documents_df(spark, texts), labels_df),
        [(0, 0, False), (1, 1, False), (2, 0, True), (5, 1, False), (6, 1, True)],
    )


def test_vocabulary_includes_all_significant_terms(spark):
    # Synthetic toxic terms, ordered differently in each toxic text.
    words = [f"w{i}" for i in range(5_000)]
    texts = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(12)
    ]
    texts += [prose(seed, 1_000) for seed in range(100)]
    labels_df = make_labels_df(
        spark, [(doc_id, 1, int(doc_id < 12)) for doc_id in range(len(texts))]
    )
    model = toxicity.fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    assert set(words) <= set(model.vectorizer.terms)


def test_scores_are_zero_without_toxic_examples(spark):
    docs_df = make_documents_df(spark, TEXTS[:2])
    model = toxicity.fit_toxicity_model(docs_df, make_labels_df(spark, [(1, 1, 0)]))
    assert_rows(
        toxicity.score_toxicity(docs_df, model).select("score"), [(0.0,), (0.0,)]
    )
