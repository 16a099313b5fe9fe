"""Encoding of texts as token ids using a `tokenizers` file."""

import json
import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartilha.llm.arrays import CodePointBatch, to_list_array, counts_to_offsets

_SPACE, _LETTER, _MARK, _OTHER = range(4)

# Approximate per-worker cache size for chunks and ids. When full, the less-used half is evicted.
CACHE_BYTES = 16 << 20
_CHUNKS_PER_BATCH = 2048


class Encoder:
    """A tokenizer wrapper that encodes without added special tokens, truncation or padding.

    A plain byte-level BPE tokenizer never merges a word with the whitespace or punctuation after
    it. For these tokenizers, texts are split at those boundaries and each chunk's token ids are
    cached. All other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_chunks = _is_plain_byte_level(json.loads(tokenizer_json))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._marks = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        if not self._by_chunks:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget_rare()
        chunks, offsets = self._chunks(CodePointBatch(texts))
        cache_idx = self._places(chunks.dictionary)[chunks.indices.to_numpy()]
        return pc.binary_join(
            to_list_array(offsets, self._known_ids.take(cache_idx)), b""
        ).to_pylist()

    def _chunks(
        self, characters: CodePointBatch
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the chunks of all texts in order, and the offset of each text's first chunk."""
        char_classes = characters.mapped(self._kind)
        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        is_boundary = np.zeros(len(char_classes) + 1, bool)
        is_boundary[1:-1] = (prev_class != _SPACE) & (next_class == _SPACE)
        is_boundary[1:-1] |= (prev_class == _LETTER) & (next_class == _MARK)
        is_boundary[characters.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = characters.substrings(boundaries[:-1], boundaries[1:])
        return chunks.dictionary_encode(), np.searchsorted(
            boundaries, characters.offsets
        )

    def _kind(self, character: str) -> int:
        """Classify a character. Whitespace and letters count only if all Unicode versions agree."""
        if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
            return _SPACE
        if character.isalpha() and unicodedata.ucd_3_2_0.category(character)[0] == "L":
            return _LETTER
        return _MARK if character in self._marks else _OTHER

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded.ids, "<u4")

    def _places(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, tokenizing and caching any misses."""
        batch_idx = pc.index_in(self._known, unique_chunks).fill_null(-1).to_numpy()
        cache_idx = np.full(len(unique_chunks), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        misses = unique_chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(misses))

        batches = (
            misses[i : i + _CHUNKS_PER_BATCH]
            for i in range(0, len(misses), _CHUNKS_PER_BATCH)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._ids_of_each, batches)]
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._uses = np.append(
            self._uses + (batch_idx >= 0), np.zeros(len(misses), np.int64)
        )
        return cache_idx

    def _ids_of_each(self, chunks: pa.Array) -> pa.Array:
        ids = self._ids(chunks.to_numpy(zero_copy_only=False).tolist())
        chunk_starts = counts_to_offsets(pc.binary_length(chunks).to_numpy())
        byte_offsets = 4 * np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), chunk_starts
        )
        buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(chunks), buffers)

    def _forget_rare(self) -> None:
        most_used = np.argsort(self._uses, kind="stable")[(len(self._uses) + 1) // 2 :]
        self._known, self._known_ids = self._known.take(
            most_used
        ), self._known_ids.take(most_used)
        self._uses = self._uses[most_used]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
