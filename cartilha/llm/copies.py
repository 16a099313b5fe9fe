"""Duplicate detection for labelled documents, so that each text is counted at most once.

Two texts are near-duplicates if their word shingles have a Jaccard similarity of at least 0.5, as
estimated by MinHash (Broder, "On the resemblance and containment of documents", 1997). This
tolerates edits to about one word in twenty, far more than a close SimHash match does. Each text is
compared only with the first text in each of its LSH buckets, so cost is linear in cluster size.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    GAP,
    PART,
    CodePointBatch,
    WordBatch,
    matrix_to_list_array,
)
from cartilha.llm.tasks import apply_text_udf, sanitize_text
from cartilha.operators.joins import lookup
from cartilha.sources.scratch import materialize

_SHINGLE_SIZE = 3
_NUM_PERMUTATIONS = 128
_ROWS_PER_BAND = 4
_JACCARD_THRESHOLD = 0.5
# Multiplying by an odd number permutes the 64-bit hashes.
_HASH_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(str(n)) | 1 for n in range(_NUM_PERMUTATIONS)], np.uint64
)


def flag_duplicates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `doc_id`, `mark` and `is_copy`, which flags exact or near-duplicates of a lower id.

    Only texts with the same label (`mark`) are compared, since a few words can change the label.
    A repeated id counts once, using its lexicographically smallest text. Null ids, ids with
    conflicting labels and blank texts are dropped.
    """
    label_bounds = labels.groupBy("doc_id").agg(
        F.min("mark").alias("mark"), F.max("mark").alias("other")
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    signature = apply_text_udf(_compute_minhash_signatures, "signature array<short>")[
        "signature"
    ]
    hashed_docs = materialize(
        lookup(
            texts,
            label_bounds.filter("mark = other").drop("other"),
            ["doc_id"],
            "inner",
        )
        .groupBy("doc_id", "mark")
        .agg(F.min(F.when(F.col("text").rlike(r"(?U)\S"), F.col("text"))).alias("text"))
        .dropna()
        .select("doc_id", "mark", signature.alias("signature"))
    )
    duplicates = _find_lsh_duplicates(hashed_docs).withColumn("is_copy", F.lit(True))
    return materialize(
        hashed_docs.drop("signature").join(duplicates, "doc_id", "left").fillna(False)
    )


def _find_lsh_duplicates(hashed_docs: DataFrame) -> DataFrame:
    """Return the `doc_id` of each text similar to the lowest-id text in one of its LSH buckets."""
    band_keys = [
        F.xxhash64(
            "mark", F.lit(start), F.slice("signature", start + 1, _ROWS_PER_BAND)
        )
        for start in range(0, _NUM_PERMUTATIONS, _ROWS_PER_BAND)
    ]
    bands = hashed_docs.select("doc_id", F.explode(F.array(*band_keys)).alias("band"))
    buckets = bands.groupBy("band").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("texts")
    )
    candidates = materialize(
        lookup(bands, buckets.filter("texts > 1"), ["band"], "inner")
        .filter(F.col("first") < F.col("doc_id"))
        .select("doc_id", "first")
        .distinct()
    )
    signatures = hashed_docs.select("doc_id", "signature")
    pairs = lookup(
        candidates.join(signatures, "doc_id"),
        signatures.toDF("first", "other"),
        ["first"],
    )
    num_matches = F.size(
        F.array_remove(F.zip_with("signature", "other", lambda a, b: a == b), False)
    )
    return (
        pairs.filter(num_matches >= _JACCARD_THRESHOLD * _NUM_PERMUTATIONS)
        .select("doc_id")
        .distinct()
    )


def _compute_minhash_signatures(texts: pa.Array) -> dict:
    """Compute MinHash signatures with 16 bits per permutation. Texts without words get zeros."""

    def classify_char(character: str) -> int:
        return PART if unicodedata.category(character)[0] in "LMN" else GAP

    words = WordBatch(CodePointBatch(pc.utf8_lower(texts)), classify_char)
    shingles = hashes = words.mapped(xxhash.xxh64_intdigest, np.uint64)
    words_left = words.offsets[words.rows + 1] - np.arange(len(hashes))
    for shift in range(1, _SHINGLE_SIZE):
        shingles = shingles * _HASH_MULTIPLIERS[0] + np.roll(hashes, -shift) * (
            shift < words_left
        )

    nonempty = np.flatnonzero(words.counts)
    min_hashes = np.zeros((len(texts), _NUM_PERMUTATIONS), np.uint64)
    for i, factor in enumerate(_HASH_MULTIPLIERS):
        min_hashes[nonempty, i] = np.minimum.reduceat(
            shingles * factor, words.offsets[nonempty]
        )
    return {"signature": matrix_to_list_array((min_hashes >> 16).astype(np.int16))}
