"""Near-duplicate detection using SimHash and an anchor-point similarity join.

The join (Afrati et al., "Anchor-points algorithms for Hamming and edit distances using
MapReduce", 2014) buckets fingerprints by anchor, a codeword of a covering code. Each fingerprint is
indexed in a home bucket within the covering radius, and probes every bucket within that radius plus
the threshold. By the triangle inequality, it probes the home bucket of each of its neighbours.

The code is the perfect 31-bit Hamming code, whose 2^26 codewords have a covering radius of 1. It
covers each half of the fingerprint separately, because two fingerprints within distance d are
within d // 2 in one half. For d = 3, that takes about 31 probes, versus about 10,000 for a single
code over the whole fingerprint. Neither approach misses a pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tasks import apply_text_udf, sanitize_text
from cartilha.operators.components import connected_components
from cartilha.operators.joins import lookup, get_shuffle_partitions
from cartilha.operators.ordered import top_n_per_group
from cartilha.operators.small import nested_literal
from cartilha.sources.scratch import materialize

SHINGLE_SIZE = 3
MAX_DISTANCE = 3
# Skewed buckets with more probes than this are split into tiles, compared by different tasks.
TILE_SIZE = 512

_HASH_SEED = 42
_CODE_BITS = 31
_CHECK_BITS = 5
_SHINGLES_PER_BATCH = 1 << 15


def simhash(shingle_size: int = SHINGLE_SIZE) -> Column:
    """Return the 64-bit SimHash fingerprint of `text` as a long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text shorter than
    `shingle_size` words is one shingle, and a text that is null or has no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_simhash_bytes(text.lower().split(), shingle_size)
            for text in encoded
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return apply_text_udf(compute_fingerprints, "fingerprint long")["fingerprint"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's minimum id.

    Fingerprints are connected if they differ in at most `max_distance` bits, including those of
    empty texts. Rows are matched on text only, so a duplicate id may appear in several groups.
    `component_id` is null only if every id in the group is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash(shingle_size).alias("fingerprint"))
    )
    representatives = _find_group_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    return lookup(fingerprints, representatives, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each `find_near_duplicate_groups` group.

    Ties are broken by a hash of the text. If both id and text match, an arbitrary row is kept.
    """
    doc_id = F.col("doc_id")
    key_fields = {
        "last": doc_id.isNull(),
        "id": F.zeroifnull(doc_id),
        "text": F.xxhash64(sanitize_text()),
    }
    row_key = F.struct(
        *[value.alias(name) for name, value in key_fields.items()]
    ).alias("identity")
    fingerprints = materialize(
        docs.select(row_key, simhash(shingle_size).alias("fingerprint"))
    )

    representatives = _find_group_representatives(
        fingerprints, F.col("identity"), max_distance
    )
    grouped = lookup(fingerprints, representatives, ["fingerprint"], "inner")
    key_counts = grouped.groupBy(
        "identity", F.expr("identity = leader AS leads")
    ).count()
    # Exclude non-representatives and all copies of a duplicated representative (one is added back).
    excluded_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    keyed_docs = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = lookup(
        keyed_docs,
        excluded_keys.select("identity"),
        ["identity"],
        "left_anti",
        like=fingerprints,
    )
    duplicate_keys = excluded_keys.filter("leads").select("identity")
    if not duplicate_keys.isEmpty():
        duplicates = lookup(
            keyed_docs, duplicate_keys, ["identity"], "left_semi", like=fingerprints
        )
        deduplicated = deduplicated.union(
            top_n_per_group(duplicates, ["identity"], ["identity"])
        )
    return deduplicated.select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) that span the near-duplicate components of distinct fingerprints.

    Each tile emits a spanning forest of its matching pairs, so a large cluster of near duplicates
    produces about as many edges as it has members.
    """
    # A small input explodes into many rows here, so repartition across all tasks first.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    probes = _generate_bucket_probes(
        fingerprints.repartition(num_partitions, "fingerprint"), max_distance
    )
    skewed_buckets = materialize(
        probes.groupBy("anchor")
        .agg(F.count_if("is_home").alias("residents"), F.count("*").alias("visitors"))
        .filter(F.col("visitors") > tile_side)
    )
    num_rows, num_columns = (
        F.ceil(F.ifnull(n, F.lit(1)) / tile_side) for n in ("residents", "visitors")
    )
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), n) for n in (num_rows, num_columns)
    )

    def assign_tiles(num_tiles: Column, get_tile_id, is_indexed: bool) -> Column:
        def build_assignment(i: Column) -> Column:
            return F.struct(
                get_tile_id(i).alias("tile"), F.lit(is_indexed).alias("is_resident")
            )

        return F.transform(F.sequence(F.lit(0), num_tiles - 1), build_assignment)

    # Replicate each indexed fingerprint across one row of tiles, and each probe across one column.
    index_tiles = assign_tiles(num_columns, lambda i: row * num_columns + i, True)
    probe_tiles = assign_tiles(num_rows, lambda i: i * num_columns + column, False)
    assignments = F.when(
        F.col("is_home"), F.concat(index_tiles, probe_tiles)
    ).otherwise(probe_tiles)
    is_indexed = F.col("is_resident")
    fingerprint = F.col("fingerprint")
    tiles = (
        lookup(probes, skewed_buckets, ["anchor"])
        .filter(num_rows > 0)
        .select("anchor", "fingerprint", F.inline(assignments))
        .groupBy("anchor", "tile")
        .agg(
            F.collect_list(F.when(is_indexed, fingerprint)).alias("residents"),
            F.collect_list(F.when(~is_indexed, fingerprint)).alias("visitors"),
        )
        .filter("size(residents) > 0 AND (size(visitors) > 1 OR residents != visitors)")
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _find_spanning_edges(
                    np.asarray(a.values), np.asarray(b.values), max_distance
                )
                for a, b in zip(batch["residents"], batch["visitors"])
            ]
            yield pa.record_batch(list(np.hstack(forests)), names=["a", "b"])

    return tiles.select("residents", "visitors").mapInArrow(
        find_tile_edges, "a long, b long"
    )


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's minimum `sort_key` as `leader`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("least"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_near_duplicate_edges(distinct, max_distance))
    members = materialize(
        distinct.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).filter("rows > 1 OR component IS NOT NULL")
    )
    representatives = members.groupBy("component").agg(F.min("least").alias("leader"))
    return lookup(members, representatives, ["component"]).select(
        "fingerprint", F.coalesce("leader", "least").alias("leader")
    )


def _generate_bucket_probes(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair each `fingerprint` with every `anchor` in range of either half, flagged by `is_home`.

    Bit i of a word has position i + 1, and a word's syndrome is the XOR of the positions of its
    set bits. Anchors are the words with syndrome 0, so the flip masks that turn a word into an
    anchor are exactly those with the same syndrome as the word.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("The distance must be from 0 to 7 bits.")
    flip_masks = [[] for _ in range(2**_CHECK_BITS)]
    for num_flips in range(1 + max_distance // 2 + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )

    word = F.expr(f"shiftrightunsigned(fingerprint, 32 * half) & {2**_CODE_BITS - 1}")
    parity_masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    parities = [
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**i
        for i, mask in enumerate(parity_masks)
    ]
    return (
        fingerprints.select("fingerprint", F.explode(F.lit([0, 1])).alias("half"))
        .withColumn(
            "flip",
            F.explode(
                nested_literal(flip_masks, "array<array<long>>")[reduce(add, parities)]
            ),
        )
        .select(
            "fingerprint",
            (word.bitwiseXOR(F.col("flip")) * 2 + F.col("half")).alias("anchor"),
            (F.bit_count("flip") <= 1).alias("is_home"),
        )
    )


def _find_spanning_edges(
    indexed: np.ndarray, probes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from a tile's fingerprints to their component's minimum."""
    is_match = (
        np.bitwise_count((indexed[:, None] ^ probes).view(np.uint64)) <= max_distance
    )
    left, right = np.nonzero(is_match)
    right = right + len(indexed)
    nodes = np.concatenate([indexed, probes])
    labels = nodes.copy()
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return np.stack([nodes, labels])[:, nodes != labels]


def _compute_simhash_bytes(words: list[bytes], shingle_size: int) -> bytes:
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_weights = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            bits
        )
    return np.packbits(bit_weights > 0).tobytes()[::-1]
