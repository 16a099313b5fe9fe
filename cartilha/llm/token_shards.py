"""Binary shard format that bit-packs token ids at the minimum fixed width.

All numbers are little-endian, and a shard has these sections:

    header          "CARTOK01", then as int64: bits per token, tokens per block, document count,
                    and the number of leading documents with a null id
    doc ids         int64 per document, ascending
    doc offsets     int64 per document, plus an end offset: the position of its first token
    block offsets   int64 per block, plus an end offset: its byte offset in the file
    blocks          token ids, least significant bit first; each block is byte-aligned
"""

import struct

import numpy as np
import pyarrow as pa

from cartilha.llm.arrays import counts_to_offsets
from cartilha.sources.storage import task_file_system

TOKENS_PER_BLOCK = 1 << 14

_MAGIC = b"CARTOK01"
_HEADER_FORMAT = "<8s4q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_token_ids(token_ids: np.ndarray, bit_width: int) -> bytes:
    """Pack token ids into `bit_width` bits each. Raises ValueError if an id doesn't fit."""
    if (
        bit_width > 32
        or token_ids.min(initial=0) < 0
        or int(token_ids.max(initial=0)) >> bit_width
    ):
        raise ValueError(f"The ids don't fit into {bit_width} bits.")
    id_bytes = token_ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bit_width % 8 == 0:
        return id_bytes[:, : bit_width // 8].tobytes()
    bits = np.unpackbits(id_bytes, bitorder="little").reshape(-1, 32)[:, :bit_width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_token_ids(packed: bytes, bit_width: int, start: int, end: int) -> np.ndarray:
    """Unpack token ids in [`start`, `end`), each from the 64-bit word at its first byte."""
    padded = packed + bytes(8)
    words = np.ndarray(len(packed) + 1, "<i8", padded, strides=1)
    bit_offsets = np.arange(start, end) * bit_width
    return (words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**bit_width - 1)).astype(
        "<u4"
    )


def write_shard(
    uri: str,
    doc_ids: list[int | None],
    lengths: np.ndarray,
    token_ids: np.ndarray,
    bit_width: int,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> None:
    """Write a shard from document `lengths` and concatenated `token_ids`.

    Null `doc_ids` must come first.
    """
    blocks = [
        pack_token_ids(token_ids[i : i + block_tokens], bit_width)
        for i in range(0, len(token_ids), block_tokens)
    ]
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        bit_width,
        block_tokens,
        len(doc_ids),
        doc_ids.count(None),
    )
    data_offset = _HEADER_BYTES + 8 * (2 * len(doc_ids) + len(blocks) + 2)
    index = [
        np.array([doc_id or 0 for doc_id in doc_ids]),
        counts_to_offsets(lengths),
        data_offset + counts_to_offsets([len(block) for block in blocks]),
    ]
    file_system, path = task_file_system(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(path) as file:
        file.writelines(
            [header, *(section.astype("<i8").tobytes() for section in index), *blocks]
        )


class TokenShard:
    """Random-access reader for a shard at an absolute path or URI. Reads only requested blocks."""

    def __init__(self, uri: str):
        file_system, path = task_file_system(uri)
        self._file = file_system.open_input_file(path)
        header = struct.unpack(_HEADER_FORMAT, self._read(0, _HEADER_BYTES))
        magic, self.width, self.block_tokens, num_docs, num_null_ids = header
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token shard.")
        index = np.frombuffer(self._read(_HEADER_BYTES, 8 * (2 * num_docs + 1)), "<i8")
        self.doc_ids = pa.array(
            index[:num_docs], mask=np.arange(num_docs) < num_null_ids
        )
        self.doc_offsets = index[num_docs:]
        num_blocks = -(-len(self) // self.block_tokens)
        block_index = self._read(_HEADER_BYTES + index.nbytes, 8 * (num_blocks + 1))
        self._block_offsets = np.frombuffer(block_index, "<i8").tolist()

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in the range [`start`, `end`)."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"The shard has {len(self):,} tokens.")
        block_size = self.block_tokens
        chunks = [np.zeros(0, "<u4")]
        for block in range(start // block_size, -(-end // block_size)):
            byte_start, byte_end = self._block_offsets[block : block + 2]
            token_range = max(start - block * block_size, 0), min(
                end - block * block_size, block_size
            )
            chunks.append(
                unpack_token_ids(
                    self._read(byte_start, byte_end - byte_start),
                    self.width,
                    *token_range,
                )
            )
        return np.concatenate(chunks)

    def document(self, position: int) -> np.ndarray:
        """Return the token ids of the document at `position` in the shard."""
        return self.tokens(*self.doc_offsets[position : position + 2].tolist())

    def _read(self, offset: int, size: int) -> bytes:
        content = self._file.read_at(size, offset)
        if len(content) != size:
            raise ValueError("The token shard is cut short.")
        return content
