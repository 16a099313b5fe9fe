"""Write and read a corpus as bit-packed token ids, ordered by `doc_id`.

A dataset is a directory containing `shards/`, files in the `token_shards` format, and `manifest/`,
a Parquet table of each shard's `file`, `n_docs`, `n_tokens` and global `start`. Every task attempt
writes shards under unique names, and the manifest is committed last. A failed or retried attempt
can therefore leave an orphan file, but never corrupts the dataset.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm.arrays import counts_to_offsets
from cartilha.llm.encoding import Encoder
from cartilha.llm.tasks import (
    broadcast,
    limit_arrow_batch_size,
    iter_text_chunks,
    sanitize_text,
)
from cartilha.llm.token_shards import (
    TOKENS_PER_BLOCK,
    TokenShard,
    required_bit_width,
    write_shard,
)
from cartilha.operators.joins import get_shuffle_partitions
from cartilha.operators.ordered import running_sum
from cartilha.sources import storage
from cartilha.sources.scratch import materialize

TOKENS_PER_SHARD = 1 << 23

_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    eos_id: int,
    shard_tokens: int = TOKENS_PER_SHARD,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, write a new dataset and return its manifest.

    `dataset_dir` must not exist yet, and PyArrow must be able to open it on the executors. A null
    or empty text is stored as `eos_id` alone. Null ids sort first, ties are broken by a hash of
    the text, and duplicate rows are preserved. A shard ends with the document that fills it, so
    no document is split. An empty DataFrame produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.exists(spark, dataset_dir):
        raise FileExistsError(f"{dataset_dir} exists already.")
    dataset_uri = storage.qualified_uri(spark, dataset_dir)
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    bit_width = required_bit_width(max(encoder.vocabulary_size, eos_id + 1))
    eos_bytes = eos_id.to_bytes(4, "little")
    encoder_bc = broadcast(spark, encoder)
    limit_arrow_batch_size(spark)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, bytes]]:
        for batch in batches:
            chunks = map(encoder_bc.value.encode, iter_text_chunks(batch["text"]))
            encoded = (token_ids + eos_bytes for chunk in chunks for token_ids in chunk)
            yield from zip(
                batch["task"].to_pylist(), batch["doc_id"].to_pylist(), encoded
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so disable tokenizer multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shards = _pack_shards(encode_documents(batches), shard_tokens)
        for shard_index, (partition_id, doc_ids, lengths, token_ids) in enumerate(
            shards
        ):
            shard_path = (
                f"shards/{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex}.tokens"
            )
            write_shard(
                f"{dataset_uri}/{shard_path}",
                doc_ids,
                lengths,
                token_ids,
                bit_width,
                block_tokens,
            )
            entry = {
                "task": partition_id,
                "number": shard_index,
                "file": shard_path,
                "n_docs": len(doc_ids),
            }
            yield pa.RecordBatch.from_pylist([entry | {"n_tokens": len(token_ids)}])

    # Salt with the source partition id so range partitioning can split heavily duplicated rows.
    sort_keys = ["doc_id", "digest"]
    shard_entries = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumns({"digest": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("task"), "doc_id", "text")
        .mapInArrow(
            write_partition,
            "task long, number long, file string, n_docs long, n_tokens long",
        )
    )
    running_totals = running_sum(
        materialize(shard_entries), [], ["task", "number"], F.col("n_tokens")
    )
    manifest = running_totals.selectExpr(
        "file", "n_docs", "n_tokens", "running - n_tokens AS start"
    )
    manifest.write.parquet(f"{dataset_dir}/manifest")
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest, with one row per shard. Fails if the dataset was never committed."""
    return spark.read.parquet(f"{dataset_dir}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each stored document's `doc_id`, global `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers; decode with `numpy.frombuffer(ids, "<u4")`.
    """
    dataset_uri = storage.qualified_uri(spark, dataset_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenShard(f"{dataset_uri}/{entry['file']}") as shard:
                yield from _iter_document_batches(shard, entry["start"])

    shards = read_manifest(spark, dataset_dir).repartition(
        get_shuffle_partitions(spark)
    )
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenDataset:
    """A view of a committed dataset as one sequence of token ids, for training without Spark."""

    def __init__(self, dataset_dir: str):
        file_system, path = storage.task_file_system(f"{dataset_dir}/manifest")
        manifest = pq.read_table(path, filesystem=file_system).sort_by("start")
        self.folder = dataset_dir
        self.files = manifest["file"].to_pylist()
        self.offsets = counts_to_offsets(manifest["n_tokens"].to_numpy())

    def __len__(self) -> int:
        return int(self.offsets[-1])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the global range [`start`, `end`), reading only their blocks."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(
                f"Tokens {start} to {end} are not all among the {len(self)} stored."
            )
        chunks = [np.zeros(0, "<u4")]
        while start < end:
            shard_index = np.searchsorted(self.offsets, start, "right") - 1
            shard_start, shard_end = self.offsets[
                shard_index : shard_index + 2
            ].tolist()
            with TokenShard(f"{self.folder}/{self.files[shard_index]}") as shard:
                chunks.append(
                    shard.tokens(start - shard_start, min(end, shard_end) - shard_start)
                )
            start = shard_end
        return np.concatenate(chunks)


def _pack_shards(documents: Iterator[tuple], shard_tokens: int) -> Iterator[tuple]:
    """Yield each shard's partition id, document ids and lengths, and concatenated token ids."""
    for first_doc in documents:
        doc_ids, lengths, packed = [], [], bytearray()
        for _, doc_id, token_ids in chain([first_doc], documents):
            doc_ids.append(doc_id)
            lengths.append(len(token_ids) // 4)
            packed += token_ids
            if len(packed) >= 4 * shard_tokens:
                break
        yield first_doc[0], doc_ids, np.array(lengths), np.frombuffer(packed, "<u4")


def _iter_document_batches(
    shard: TokenShard, shard_start: int
) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(
        shard.doc_offsets[:-1] // _TOKENS_PER_BATCH, return_index=True
    )
    for start, end in zip(batch_starts, [*batch_starts[1:], len(shard.doc_ids)]):
        offsets = shard.doc_offsets[start : end + 1]
        token_ids = shard.tokens(int(offsets[0]), int(offsets[-1]))
        tokens_by_doc = np.split(token_ids, offsets[1:-1] - offsets[0])
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start:end],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": [tokens.tobytes() for tokens in tokens_by_doc],
            }
        )
