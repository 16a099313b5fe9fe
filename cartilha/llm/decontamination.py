"""Detection and removal of benchmark contamination in training documents.

Documents and benchmark items are tokenized into words: runs of ASCII letters, digits and non-ASCII
characters, with A to Z lowercased. Every benchmark word n-gram is added to a broadcast hash set.
Tasks hash their documents' n-grams the same way and verify each candidate word by word, so hash
collisions cause no false positives and no documents are shuffled.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm import spans
from cartilha.llm.arrays import (
    GAP,
    PART,
    CodePointBatch,
    Sparse,
    WordBatch,
    expand_ranges,
    to_list_array,
    offsets_to_segment_ids,
)
from cartilha.llm.tasks import (
    broadcast,
    apply_text_udf,
    unique_column_name,
    apply_with_temp_column,
    sanitize_text,
    with_struct_fields,
)
from cartilha.operators.combining import union_all
from cartilha.operators.joins import lookup
from cartilha.operators.ordered import running_sum
from cartilha.sources.scratch import materialize

NGRAM_SIZE = 10
# Maximum benchmark text to index and broadcast at once. Larger benchmarks take multiple passes.
BENCHMARK_CHUNK_BYTES = 4 << 20

_WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits)
_HASH_FACTOR = 0x9E3779B97F4A7C15
_SPAN_SCHEMA = "struct<start: int, end: int, first_word: int, end_word: int>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a benchmark n-gram), `item_ids` and `spans`.

    `benchmark` must have `item_id` and `text`. An item shorter than `ngram_size` is treated as a
    single n-gram, and items without words are ignored. `item_ids` holds the ids of matching items
    as sorted, distinct strings; items with a null id still match but are not listed. `spans` holds
    the matched ranges. Null text has no words, and an empty benchmark matches nothing.
    """

    def add_match_columns(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumns(
            {
                "n_words": matches["n_words"],
                "n_hit": spans.total_span_length(
                    spans.merge_spans(matches["spans"], "first_word", "end_word")
                ),
                "item_ids": F.sort_array(
                    F.array_distinct(F.array_compact(matches["item_ids"]))
                ),
                "spans": spans.merge_spans(matches["spans"]),
            }
        )

    return _apply_with_matches(
        docs, benchmark, ngram_size, chunk_bytes, add_match_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram; see `find_contamination`."""

    def drop_matched_rows(df: DataFrame, matches: Column) -> DataFrame:
        return df.filter(F.size(matches["spans"]) == 0)

    return _apply_with_matches(
        docs, benchmark, ngram_size, chunk_bytes, drop_matched_rows
    )


def redact_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    replacement: str = "",
    ngram_size: int = NGRAM_SIZE,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Replace each matched span in `text`, keeping all rows. Null text stays null."""

    def redact_matches(df: DataFrame, matches: Column) -> DataFrame:
        return df.withColumn("text", spans.replace_spans(matches["spans"], replacement))

    return _apply_with_matches(docs, benchmark, ngram_size, chunk_bytes, redact_matches)


class NgramSet:
    """Distinct benchmark n-grams of one length, sorted by hash, with the items containing each."""

    def __init__(
        self, word_ids: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.words = word_ids
        self.steps = np.arange(length)
        ngrams = word_ids[starts[:, None] + self.steps]
        _, first_idx, ngram_ids = np.unique(
            ngrams, axis=0, return_index=True, return_inverse=True
        )
        hashes = self._hash(word_ids, starts[first_idx])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.starts = starts[first_idx][order]
        self.items = Sparse.counting(
            np.argsort(order)[ngram_ids.ravel()], items, len(order)
        )

    def find(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` at which `word_ids` match an n-gram, and the matching n-gram ids."""
        hashes = self._hash(word_ids, starts)
        bounds = [
            np.searchsorted(self.hashes, hashes, side) for side in ("left", "right")
        ]
        probes, ngram_ids = expand_ranges(*bounds)
        candidates = word_ids[starts[probes, None] + self.steps]
        is_match = (
            candidates == self.words[self.starts[ngram_ids, None] + self.steps]
        ).all(axis=1)
        return starts[probes[is_match]], ngram_ids[is_match]

    def _hash(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for step in self.steps:
            hashes = (hashes + word_ids[starts + step].astype(np.uint64)) * np.uint64(
                _HASH_FACTOR
            )
        return hashes


class BenchmarkIndex:
    """An index of benchmark items: a word-to-id mapping and one `NgramSet` per n-gram length."""

    def __init__(self, items: pa.Table, ngram_size: int):
        _, words = _normalize_and_tokenize(items["text"].combine_chunks())
        self.item_ids = items["item_id"].combine_chunks()
        self.numbers = {word: word_id for word_id, word in enumerate(words.vocabulary)}
        lengths = np.minimum(words.counts, ngram_size)
        self.window_sets = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero(lengths == length)
            item_idx, starts = expand_ranges(
                words.offsets[rows], words.offsets[rows + 1] - length + 1
            )
            self.window_sets[length] = NgramSet(
                words.ids, starts, rows[item_idx], length
            )

    def scan(self, texts: pa.Array) -> dict:
        """Return each text's word count, matching item ids and matched spans."""
        characters, words = _normalize_and_tokenize(texts)
        word_ids = words.mapped(lambda word: self.numbers.get(word, -1))
        # A matching n-gram cannot cross a text boundary or include an out-of-vocabulary word.
        positions = np.arange(len(word_ids))
        stops = np.where(word_ids < 0, positions, words.offsets[words.rows + 1])
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

        is_match = np.zeros(len(word_ids), bool)
        rows = [words.rows[:0]]
        items = [positions[:0]]
        for length, ngram_set in self.window_sets.items():
            starts, ngram_ids = ngram_set.find(
                word_ids, np.flatnonzero(max_lengths >= length)
            )
            is_match[starts[:, None] + ngram_set.steps] = True
            matched_ngrams = Sparse.counting(words.rows[starts], ngram_ids, len(texts))
            matched_items = ngram_set.items.take(matched_ngrams.columns)
            rows.append(
                offsets_to_segment_ids(matched_ngrams.offsets)[
                    offsets_to_segment_ids(matched_items.offsets)
                ]
            )
            items.append(matched_items.columns)
        matched_items = Sparse.counting(
            np.concatenate(rows), np.concatenate(items), len(texts)
        )
        return {
            "n_words": words.counts,
            "item_ids": to_list_array(
                matched_items.offsets, self.item_ids.take(matched_items.columns)
            ),
            "spans": _build_match_spans(is_match, words, characters),
        }


def _normalize_and_tokenize(texts: pa.Array) -> tuple[CodePointBatch, WordBatch]:
    characters = CodePointBatch(pc.ascii_lower(texts))
    words = WordBatch(
        characters, lambda c: PART if c in _WORD_CHARACTERS or not c.isascii() else GAP
    )
    return characters, words


def _build_match_spans(
    is_match: np.ndarray, words: WordBatch, characters: CodePointBatch
) -> pa.Array:
    """Return each text's maximal runs of matched words as a list of `_SPAN_SCHEMA` structs."""
    continues_run = np.zeros(len(is_match) + 1, bool)
    continues_run[1:-1] = is_match[1:] & is_match[:-1]
    continues_run[words.offsets] = False
    first_words = np.flatnonzero(is_match & ~continues_run[:-1])
    last_words = np.flatnonzero(is_match & ~continues_run[1:])
    rows = words.rows[first_words]
    fields = {
        "start": words.starts[first_words] - characters.offsets[rows],
        "end": words.ends[last_words] - characters.offsets[rows],
        "first_word": first_words - words.offsets[rows],
        "end_word": last_words + 1 - words.offsets[rows],
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(np.searchsorted(first_words, words.offsets), runs)


def _apply_with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    chunk_bytes: int,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply `transform` to the documents and a struct of their matches in the full benchmark."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    final_chunk, *prior_chunks = _split_benchmark(benchmark, chunk_bytes)
    if not prior_chunks:
        return apply_with_temp_column(
            docs, _build_match_column(final_chunk, ngram_size), transform
        )

    # Only one chunk is in memory at a time. Prior chunks' matches are materialized by text digest.
    digest = F.sha2(sanitize_text(), 256).alias("digest")
    prior_col = unique_column_name(docs, "before")
    prior_matches = union_all(
        _materialize_matches(docs.select(digest, "text"), chunk, ngram_size)
        for chunk in prior_chunks
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    ]
    by_digest = prior_matches.groupBy("digest").agg(
        F.struct(*agg_exprs).alias(prior_col)
    )
    joined = lookup(
        docs.select(digest, F.struct("*").alias("row")), by_digest, ["digest"]
    )

    def merge_and_transform(df: DataFrame, matches: Column) -> DataFrame:
        for name in ("item_ids", "spans"):
            merged = F.coalesce(
                F.concat(matches[name], F.col(prior_col)[name]), matches[name]
            )
            matches = matches.withField(name, merged)
        return transform(df, matches)

    return apply_with_temp_column(
        joined.select("row.*", prior_col),
        _build_match_column(final_chunk, ngram_size),
        merge_and_transform,
    ).drop(prior_col)


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> list[DataFrame]:
    """Split the benchmark into chunks that exceed `chunk_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item_id")) + 1
    if items.agg(F.zeroifnull(F.sum(item_bytes))).first()[0] <= chunk_bytes:
        return [items]
    chunked = running_sum(items.distinct(), [], ["item_id", "text"], item_bytes)
    chunked = materialize(
        chunked.withColumn("part", F.floor(F.col("running") / chunk_bytes))
    )
    chunk_ids = [row.part for row in chunked.select("part").distinct().collect()]
    return [
        chunked.filter(F.col("part") == chunk_id).select(*items.columns)
        for chunk_id in chunk_ids
    ]


def _build_match_column(items: DataFrame, ngram_size: int) -> Column:
    index = broadcast(items.sparkSession, BenchmarkIndex(items.toArrow(), ngram_size))
    schema = f"n_words long, item_ids array<string>, spans array<{_SPAN_SCHEMA}>"
    return apply_text_udf(lambda texts: index.value.scan(texts), schema)


def _materialize_matches(
    texts: DataFrame, items: DataFrame, ngram_size: int
) -> DataFrame:
    matches = with_struct_fields(texts, _build_match_column(items, ngram_size)).drop(
        "text", "n_words"
    )
    return materialize(matches.filter(F.size("spans") > 0).distinct())
