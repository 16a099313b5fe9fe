"""Tests for the WordPiece counting automaton against greedy longest-match tokenization."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cartilha.llm.queries import (
    TOKENIZER_FILENAME,
    WORD_PIECE_FILENAME,
    get_tokenizer_path,
)
from cartilha.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.llm.corpus import SYLLABLES, make_documents_df, prose
from tests.support import assert_rows

WORDPIECE_STRATEGY = st.tuples(
    st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
).map("".join)


def count_greedy_wordpieces(word: str, vocabulary: set[str]) -> int:
    num_pieces = 0
    while word:
        prefix = "##" if num_pieces else ""
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return 0
        word, num_pieces = word[match_ends[-1] :], num_pieces + 1
    return num_pieces


@settings(max_examples=500, deadline=None)
@given(
    st.sets(WORDPIECE_STRATEGY, min_size=4),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_counts_match_greedy_reference(vocabulary, words):
    counter = WordPieceCounter(vocabulary)
    assert list(map(counter.count, words)) == [
        count_greedy_wordpieces(word, vocabulary) for word in words
    ]


def test_counting_takes_linear_time_on_worst_case_backtracking_input():
    counter = WordPieceCounter(["a", "##a", "##" + "a" * 5_000 + "b"])
    start_time = time.process_time()
    assert counter.count("a" * 200_000) == 200_000
    assert time.process_time() - start_time < 2


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocabulary = ["[UNK]", *read_vocabulary(get_tokenizer_path(WORD_PIECE_FILENAME))]
    token_to_id = {token: token_id for token_id, token in enumerate(vocabulary)}
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.save(str(tmp_path / "pieces.json"))

    texts = [None, "", " \n", "don't ##stop—«now»", "a\U0010fffdb 漢字 x", "ab" * 300]
    texts += [prose(seed, lang=lang) for seed, lang in enumerate(SYLLABLES)]
    encoded = [tokenizer.encode(text or "").ids for text in texts]
    counts_df = count_tokens(
        make_documents_df(spark, texts), read_vocabulary(str(tmp_path / "pieces.json"))
    )
    assert_rows(
        counts_df.select("doc_id", "n_tokens", "n_unknown"),
        [(doc_id, len(ids), ids.count(0)) for doc_id, ids in enumerate(encoded)],
    )
    assert any(0 in ids for ids in encoded)


def test_read_vocabulary_accepts_text_file_and_rejects_non_wordpiece_tokenizer(
    tmp_path,
):
    (tmp_path / "vocab.txt").write_text("un\n##able\n")
    assert read_vocabulary(str(tmp_path / "vocab.txt")) == ["un", "##able"]
    with pytest.raises(ValueError, match="not a word-piece"):
        read_vocabulary(get_tokenizer_path(TOKENIZER_FILENAME))
