"""Test that weighted signature collision rates match the generalised Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartilha.llm.fingerprints import (
    signature_to_hex,
    fingerprint_texts,
    signature_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import get_physical_plan, collect_rows

# Term frequencies for pairs of texts over a shared vocabulary.
WEIGHT_VECTOR_PAIRS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [2]),
    ([3], [30]),
    ([9, 1, 4], [2, 7, 4]),
    ([40, *[1] * 60, *[0] * 20], [25, *[0] * 20, *[2] * 60]),
    ([2, 0], [0, 2]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    trials, samples = 500, 8
    texts = [
        " ".join(
            f"w{trial}x{term_id}"
            for term_id, count in enumerate(counts)
            for _ in range(count)
        )
        for pair in WEIGHT_VECTOR_PAIRS
        for trial in range(trials)
        for counts in pair
    ]
    signature_rows = sorted(
        collect_rows(
            fingerprint_texts(make_documents_df(spark, texts), samples=samples)
        )
    )
    signatures = np.array([row[1] for row in signature_rows]).reshape(
        len(WEIGHT_VECTOR_PAIRS), trials, 2, samples
    )
    collision_rates = (signatures[:, :, 0] == signatures[:, :, 1]).mean(axis=(1, 2))
    jaccard = np.array(
        [
            np.minimum(a, b).sum() / np.maximum(a, b).sum()
            for a, b in WEIGHT_VECTOR_PAIRS
        ]
    )
    assert (
        abs(collision_rates - jaccard)
        <= 4 * np.sqrt(jaccard * (1 - jaccard) / trials / samples)
    ).all()


def test_signature_depends_only_on_bag_of_words(spark):
    texts = [
        "Um dois, dois três.",
        "três DOIS um\ndois",
        "um dois três " * 50,
        None,
        "",
        "?!",
    ]
    signatures = dict(
        collect_rows(fingerprint_texts(make_documents_df(spark, texts), samples=8))
    )
    assert (
        signatures[0] == signatures[1] != signatures[2]
        and signatures[3] == signatures[4] == signatures[5]
    )
    assert not set(signatures[0]) & set(signatures[3])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_every_row_without_python_udf_or_term_shuffle(spark, rows):
    signatures_df = fingerprint_texts(
        make_edge_case_documents_df(spark, rows), ["doc_id", "a.b", "signature"], 4
    )
    plan = get_physical_plan(signatures_df)
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") <= 1
    assert signatures_df.columns == ["doc_id", "a.b", "signature"]
    assert Counter(row[0] for row in collect_rows(signatures_df)) == Counter(
        row[0] for row in rows
    )


def test_signature_similarity_and_hex_encoding(spark):
    a = F.lit([1, -1, 3, 255])
    b = F.lit([1, -1, 4, 255])
    row = spark.range(1).select(signature_similarity(a, b), signature_to_hex(a)).first()
    assert tuple(row) == (0.75, "00000001ffffffff00000003000000ff")
