"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from cartilha.llm import simhash
from cartilha.operators.small import small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    prose,
)
from tests.support import assert_rows, get_physical_plan, collect_rows


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_close_pairs_brute_force(fingerprints, max_distance: int = 3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_fingerprint_clusters(
    num_clusters: int, cluster_size: int, max_flips: int, bits=range(64)
) -> set[int]:
    rng = random.Random(num_clusters)
    return {
        to_signed_int64(
            centre
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips)))
        )
        for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    }


def collect_close_links(spark, fingerprints, *args) -> list[tuple]:
    fingerprints_df = small_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    return collect_rows(simhash.find_near_duplicate_edges(fingerprints_df, *args))


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(3, 512), (3, 2), (1, 512), (5, 512)]
)
def test_connected_components_match_brute_force(spark, distance, tile_side):
    fingerprints = make_fingerprint_clusters(150, 5, 4) | make_fingerprint_clusters(
        3, 9, 3, [0, 30, 31, 32, 62, 63]
    )
    edges = collect_close_links(spark, fingerprints, distance, tile_side)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs_brute_force(fingerprints, distance)
    )


def test_dense_cluster_is_connected_with_few_edges(spark):
    fingerprints = make_fingerprint_clusters(1, 1_500, 2)
    edges = set(collect_close_links(spark, fingerprints))
    assert len(set(find_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < len(find_close_pairs_brute_force(fingerprints)) / 8


def test_skewed_anchor_is_partitioned_by_tile(spark):
    cluster_df = small_table(
        spark,
        [(value,) for value in make_fingerprint_clusters(1, 50, 2)],
        "fingerprint long",
    )
    plan = get_physical_plan(simhash.find_near_duplicate_edges(cluster_df, tile_side=8))
    assert re.search(r"Exchange hashpartitioning\(anchor#\w+, tile#", plan)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_fingerprints_and_groups_handle_edge_cases(spark, rows):
    fingerprints = [(doc_id, plain_simhash(text)) for doc_id, text, _ in rows]
    expected = [
        (
            *row,
            min(
                (
                    other_id
                    for other_id, other in fingerprints
                    if other == row[1] and other_id is not None
                ),
                default=None,
            ),
        )
        for row in fingerprints
    ]
    assert_rows(
        simhash.find_near_duplicate_groups(make_edge_case_documents_df(spark, rows)),
        expected,
    )


def test_deduplication_keeps_one_document_per_component(spark, as_if_large):
    words = prose(0, 600).split()
    texts = [prose(1, 600)] * 30
    for step in range(25):
        words[step * 20] = "Edited"
        texts.append(" ".join(words))
    fingerprints = list(map(plain_simhash, texts))
    components = find_connected_components(
        fingerprints, find_close_pairs_brute_force(set(fingerprints))
    )
    canonical_ids = {
        min(map(fingerprints.index, component)) for component in components.values()
    }
    assert len(canonical_ids) < len(set(fingerprints)) / 2
    deduplicated_df = simhash.drop_near_duplicates(make_documents_df(spark, texts))
    assert_rows(deduplicated_df, [(doc_id, texts[doc_id]) for doc_id in canonical_ids])
