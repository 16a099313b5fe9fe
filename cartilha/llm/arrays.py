"""NumPy representations of text batches: code points, words and sparse per-text counts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Character classes for tokenization: separator, word character and single-character word.
GAP, PART, ALONE = 0, 1, 2


class CodePointBatch:
    """Non-null texts concatenated into one code point array. Text i starts at `offsets[i]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        self._bytes = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ]
        self._first_bytes = np.flatnonzero(np.append(self._bytes & 0xC0 != 0x80, True))
        self.points = np.frombuffer(
            str(self._bytes, "utf-8").encode("utf-32-le"), "<u4"
        )
        self.offsets = np.searchsorted(
            self._first_bytes, byte_offsets - byte_offsets[0]
        )

    def mapped(self, func: Callable[[str], int], dtype: type = np.uint8) -> np.ndarray:
        """Map `func` over the characters, calling it once per distinct character."""
        code_points = np.union1d(
            np.arange(128), self.points[self.points >= 128]
        ).tolist()
        lookup = np.zeros(code_points[-1] + 1, dtype)
        lookup[code_points] = [func(chr(code_point)) for code_point in code_points]
        return lookup.take(self.points)

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the substrings for sorted, non-overlapping character ranges."""
        byte_offsets = np.append(
            self._first_bytes[np.column_stack([starts, ends])], len(self._bytes)
        )
        with_gaps = pa.LargeStringArray.from_buffers(
            len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(self._bytes)
        )
        return with_gaps.take(np.arange(0, len(with_gaps), 2))


class WordBatch:
    """A batch of texts tokenized into dictionary-encoded words, in their original order.

    Word j is `vocabulary[ids[j]]`, belongs to text `rows[j]`, and spans the character range
    `starts[j]:ends[j]`. Text i has `counts[i]` words, starting at word `offsets[i]`.
    """

    def __init__(self, characters: CodePointBatch, classify_char: Callable[[str], int]):
        char_classes = characters.mapped(classify_char)
        in_word = char_classes != GAP
        is_word_part = char_classes == PART
        continues_word = np.zeros(len(char_classes) + 1, bool)
        continues_word[1:-1] = is_word_part[1:] & is_word_part[:-1]
        continues_word[characters.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, characters.offsets)
        self.counts = np.diff(self.offsets)
        self.rows = offsets_to_segment_ids(self.offsets)
        encoded = characters.substrings(self.starts, self.ends).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)

    def mapped(self, func: Callable[[str], int], dtype: type = np.int64) -> np.ndarray:
        """Map `func` over the words, calling it once per distinct word."""
        return np.fromiter(map(func, self.vocabulary), dtype, len(self.vocabulary))[
            self.ids
        ]


class Sparse(NamedTuple):
    """A CSR matrix. Row i is the slice `offsets[i]:offsets[i + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, rows: np.ndarray, columns: np.ndarray, num_rows: int) -> "Sparse":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        column_bits = int(columns.max(initial=0)).bit_length()
        key_dtype = np.uint32 if num_rows << column_bits < 2**32 else np.uint64
        packed_keys, counts = np.unique(
            rows.astype(key_dtype) << column_bits | columns.astype(key_dtype),
            return_counts=True,
        )
        offsets = np.searchsorted(
            packed_keys, np.arange(num_rows + 1, dtype=key_dtype) << column_bits
        )
        return cls(
            offsets, (packed_keys & (2**column_bits - 1)).astype(np.int64), counts
        )

    @classmethod
    def from_lists(cls, table: pa.Table) -> "Sparse":
        """Build a matrix from an Arrow table with the columns produced by `as_lists`."""
        columns, values = (
            table[name].combine_chunks() for name in ("columns", "values")
        )
        offsets = counts_to_offsets(columns.value_lengths().to_numpy())
        return cls(offsets, columns.flatten().to_numpy(), values.flatten().to_numpy())

    def as_lists(self) -> dict[str, pa.Array]:
        """Return each row's `columns` and `values` as Arrow list arrays matching SPARSE_SCHEMA."""
        return {
            name: to_list_array(self.offsets, getattr(self, name))
            for name in ("columns", "values")
        }

    def take(self, rows: np.ndarray) -> "Sparse":
        """Return the submatrix for the given row indices."""
        starts = self.offsets[rows]
        ends = self.offsets[rows + 1]
        _, indices = expand_ranges(starts, ends)
        return Sparse(
            counts_to_offsets(ends - starts),
            self.columns[indices],
            self.values[indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of the dense `weights` matrix."""
        products = np.zeros((len(self.offsets) - 1, len(weights)))
        for i, vector in enumerate(weights):
            products[:, i] = reduce_segments(
                vector[self.columns] * self.values, self.offsets
            )
        return products


SPARSE_SCHEMA = "columns array<int>, values array<double>"


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range IDs and positions."""
    offsets = counts_to_offsets(ends - starts)
    range_ids = offsets_to_segment_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment of `values` with `ufunc` (sum by default). Empty segments give 0."""
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    results = np.zeros(len(offsets) - 1)
    results[non_empty_ids] = ufunc.reduceat(
        values, offsets[non_empty_ids], dtype=np.float64
    )
    return results


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split `values` at `offsets` into an Arrow list array."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a dense matrix. Inverse of `matrix_to_list_array`."""
    values = rows.flatten().to_numpy()
    return values.reshape(len(rows), len(values) // max(len(rows), 1))
