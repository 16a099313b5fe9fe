"""Count greedy WordPiece tokens in linear time, without materializing them.

Longest-match-first tokenization backtracks whenever a match fails, which is quadratic in word
length. This automaton (Song et al., "Fast WordPiece tokenization", 2021) reads each character
once. For every node of the vocabulary trie, it precomputes how many tokens the greedy algorithm
would emit if the match failed there, and the failure link to resume from.
"""

import json
import string
import unicodedata
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cartilha.llm.arrays import (
    ALONE,
    GAP,
    PART,
    CodePointBatch,
    WordBatch,
    reduce_segments,
)
from cartilha.llm.tasks import broadcast, apply_text_udf, with_struct_fields

CONTINUATION = "##"

# The two roots of the trie: one for word-initial pieces and one for continuation pieces.
_START, _REST = 0, 1
_SENTENCEPIECE_SPACE = "▁"


class WordPieceCounter:
    """Token-counting automaton for a vocabulary in which `##` marks continuation pieces."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)

        queue = deque([_START, _REST])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _REST, 1
                else:
                    self.failure[node], num_popped = self._follow(
                        self.failure[parent], character
                    )
                    self.popped[node] = self.popped[parent] + num_popped

    def count(self, word: str) -> int:
        """Return the number of greedy tokens in a word, or 0 if it can't be tokenized."""
        node, num_tokens = self._follow(_START, word)
        while node not in (None, _REST):
            node, num_tokens = self.failure[node], num_tokens + self.popped[node]
        return 0 if node is None else num_tokens

    def count_texts(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the `count_tokens` columns for a batch of texts."""
        words = WordBatch(CodePointBatch(texts), _classify_character)
        token_counts = words.mapped(self.count)
        return {
            "n_words": words.counts,
            "n_tokens": reduce_segments(np.maximum(token_counts, 1), words.offsets),
            "n_unknown": reduce_segments(token_counts == 0, words.offsets),
        }

    def _insert(self, piece: str) -> int:
        is_continuation = piece.startswith(CONTINUATION) and piece != CONTINUATION
        node = _REST if is_continuation else _START
        for character in piece.removeprefix(CONTINUATION) if is_continuation else piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _follow(self, node: int | None, characters: str) -> tuple[int | None, int]:
        """Consume `characters`; return the final node, if any, and the number of tokens emitted."""
        children, num_tokens = self.children, 0
        for character in characters:
            while node is not None and character not in children[node]:
                node, num_tokens = self.failure[node], num_tokens + self.popped[node]
            if node is None:
                break
            node = children[node][character]
        return node, num_tokens


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown`, the number of words that can't be tokenized.

    Words are split on whitespace, and each punctuation mark is a word. Matching is case- and
    accent-sensitive, with no limit on word length. An unknown word counts as one token. A null or
    blank text has no tokens.
    """
    counter = broadcast(docs.sparkSession, WordPieceCounter(vocabulary))
    schema_ddl = "n_words long, n_tokens long, n_unknown long"
    return with_struct_fields(
        docs, apply_text_udf(lambda texts: counter.value.count_texts(texts), schema_ddl)
    )


def read_vocabulary(path: str) -> list[str]:
    """Read pieces from a text file (one per line), a WordPiece `.json` or a SentencePiece `.model`.

    SentencePiece pieces with the space marker are word-initial, and the rest are continuations.
    Single characters are both, since that model may emit a standalone space before them.
    """
    if path.endswith(".model"):
        return sorted(
            _extract_word_pieces(sentencepiece.SentencePieceProcessor(model_file=path))
        )
    text = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return text.split()
    model = json.loads(text)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION:
        raise ValueError(f"{path} is not a word-piece tokenizer.")
    return list(model["vocab"])


def _extract_word_pieces(model: sentencepiece.SentencePieceProcessor) -> set[str]:
    pieces = set()
    for piece_id in range(len(model)):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            if piece.startswith(_SENTENCEPIECE_SPACE):
                pieces.add(piece[1:])
            else:
                pieces.update([CONTINUATION + piece, piece[:1]])
    return {piece for piece in pieces if piece and _SENTENCEPIECE_SPACE not in piece}


def _classify_character(character: str) -> int:
    if character.isspace():
        return GAP
    is_punctuation = (
        character in string.punctuation or unicodedata.category(character)[0] == "P"
    )
    return ALONE if is_punctuation else PART
