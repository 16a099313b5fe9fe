"""Test that contamination detection is exact regardless of hash collisions or benchmark size."""

import random

import pyarrow as pa
import pytest

from cartilha.llm import decontamination
from cartilha.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import make_benchmark_df, make_documents_df
from tests.support import assert_rows, get_physical_plan, collect_rows

NGRAM_SIZE = 4


def make_random_texts(seed: int, count: int, max_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(rng.choices("abcde", k=rng.randint(2, max_words)))
        for _ in range(count)
    ]


def compute_expected_overlap(text: str, items: list[str]) -> tuple:
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        size = min(NGRAM_SIZE, len(item_words))
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize("part_bytes", [decontamination.BENCHMARK_CHUNK_BYTES, 70])
def test_overlap_matches_brute_force_search(spark, part_bytes):
    texts = make_random_texts(0, 150, 40) * 2
    items = make_random_texts(1, 12, 9)
    tables = make_documents_df(spark, texts), make_benchmark_df(
        spark, list(enumerate(items))
    )
    result_df = find_contamination(*tables, NGRAM_SIZE, part_bytes)
    assert_rows(
        result_df.select("text", "n_words", "n_hit", "item_ids"),
        [(text, *compute_expected_overlap(text, items)) for text in texts],
    )


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "_HASH_FACTOR", 0)
    texts = make_random_texts(2, 50, 20)
    items = make_random_texts(3, 6, 9)
    benchmark_table = pa.table({"item_id": list(map(str, range(6))), "text": items})
    matches = decontamination.BenchmarkIndex(benchmark_table, NGRAM_SIZE).scan(
        pa.array(texts)
    )
    assert matches["item_ids"].to_pylist() == [
        compute_expected_overlap(text, items)[2] for text in texts
    ]


class TestRemoval:
    TEXTS = [
        "😀 Before. ONE two,\nthree_four five! After one two three four",
        "one two three",
        "four five, and ÉTÉ X",
        "été x",
        None,
    ]

    @pytest.fixture
    def tables(self, spark):
        benchmark_df = make_benchmark_df(
            spark, [(1, "One two three four five."), (2, "été X")]
        )
        return make_documents_df(spark, self.TEXTS), benchmark_df

    def test_redacts_spans_from_original_text(self, tables):
        redacted_df = redact_contamination(*tables, "_", NGRAM_SIZE)
        assert_rows(
            redacted_df,
            list(enumerate(["😀 Before. _! After _", *self.TEXTS[1:3], "_", None])),
        )

    def test_drops_documents_in_single_scan_without_shuffle(self, tables):
        clean_df = drop_contaminated(*tables, NGRAM_SIZE)
        assert "Exchange" not in get_physical_plan(clean_df)
        assert get_physical_plan(clean_df).count("ArrowEvalPython") == 1
        assert [doc_id for doc_id, _ in collect_rows(clean_df)] == [1, 2, 4]

    def test_redacts_long_text_with_many_matches(self, spark):
        tables = make_documents_df(spark, ["é leak " * 100_000]), make_benchmark_df(
            spark, [(1, "Leak")]
        )
        assert_rows(redact_contamination(*tables), [(0, "é  " * 100_000)])
