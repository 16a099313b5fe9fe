"""Tests that token IDs round-trip through bit-packed files and match the reference tokenizer."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartilha.llm import encoding, queries, token_files, token_shards
from cartilha.llm.queries import TOKENIZER_FILENAME, get_tokenizer_path
from cartilha.llm.token_shards import TokenShard
from cartilha.operators.small import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_rows, collect_rows

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\u3000"
EDGE_CASE_FRAGMENTS = [*WHITESPACE_CHARS, *"a1.,'é漢😀\x00", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILENAME))


@pytest.fixture(scope="module")
def encoder() -> encoding.Encoder:
    return encoding.Encoder(Path(get_tokenizer_path(TOKENIZER_FILENAME)).read_text())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_cache_eviction_keeps_frequent_chunks_and_preserves_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "CACHE_BYTES", 5_000)
    encoder = encoding.Encoder(tokenizer.to_str())
    for text in (f"Always {prose(seed)}" for seed in range(50)):
        (ids,) = encoder.encode(pa.array([text]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text).ids
    assert len(encoder._known) < 300 and encoder._uses.max() == 49


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_packs_ids_at_exact_bit_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 2**width, 100), 2**width - 1
    )
    packed = token_shards.pack_token_ids(ids, width)
    expected_bits = sum(
        int(value) << width * position for position, value in enumerate(ids)
    )
    assert packed == expected_bits.to_bytes(-(-101 * width // 8), "little")
    assert (
        token_shards.unpack_token_ids(packed, width, 13, 101).tolist()
        == ids[13:].tolist()
    )
    with pytest.raises(ValueError, match="fit"):
        token_shards.pack_token_ids(ids + 1, width)


def test_required_bit_width_is_minimal_for_vocabulary_size():
    sizes = [1, 2, 3, 32_000, 50_257, 65_536, 65_537]
    assert [token_shards.required_bit_width(size) for size in sizes] == [
        1,
        1,
        2,
        15,
        16,
        16,
        17,
    ]


def test_shard_supports_range_reads_and_detects_truncation(tmp_path):
    shard_path = tmp_path / "shard"
    ids = np.arange(1_000, 1_023)
    token_shards.write_shard(
        str(shard_path), [None, -4, 9], np.array([3, 1, 19]), ids, 11, 5
    )
    with TokenShard(str(shard_path)) as shard:
        assert shard.doc_ids.to_pylist() == [None, -4, 9] and shard.document(
            1
        ).tolist() == [1_003]
        ranges = [(start, end) for end in range(24) for start in range(end + 1)]
        assert all(shard.tokens(a, b).tolist() == ids[a:b].tolist() for a, b in ranges)
    shard_path.write_bytes(shard_path.read_bytes()[:-1])
    with TokenShard(str(shard_path)) as shard, pytest.raises(
        ValueError, match="cut short"
    ):
        shard.document(2)


def test_documents_round_trip_in_id_order_with_global_offsets(
    spark, tokenizer, as_if_large
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    doc_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    docs_df = small_table(spark, list(zip(doc_ids, texts)), "doc_id long, text string")
    expected, offset = [], 0
    for doc_id, text in sorted(zip(doc_ids, texts)):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(tokens), zlib.crc32(tokens)))
        offset += len(tokens)
    assert_rows(queries.write_and_verify_tokens(docs_df), expected)


def test_small_shards_round_trip_with_custom_tokenizer_ignoring_orphan_files(
    spark, tmp_path
):
    output_dir = str(tmp_path / "my tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    texts = list(map(prose, range(20)))
    manifest_df = token_files.write_token_files(
        make_documents_df(spark, texts), output_dir, tokenizer_path, 70_000, 300, 64
    )
    shard_paths = sorted(Path(output_dir, "shards").iterdir())
    assert len(shard_paths) == manifest_df.count() > 4
    with TokenShard(str(shard_paths[0])) as shard:
        assert shard.width == 17
    Path(output_dir, "shards/unlisted.tokens").write_bytes(shard_paths[0].read_bytes())

    stored_rows = sorted(collect_rows(token_files.read_token_files(spark, output_dir)))
    encoded = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert [np.frombuffer(row[3], "<u4").tolist() for row in stored_rows] == [
        [*document.ids, 70_000] for document in encoded
    ]
    assert [row[1] + row[2] for row in stored_rows[:-1]] == [
        row[1] for row in stored_rows[1:]
    ]
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            make_documents_df(spark, texts), output_dir, tokenizer_path, 2
        )
