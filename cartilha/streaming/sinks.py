"""Streaming sinks that neither lose nor duplicate rows across restarts.

Each stream stores its checkpoint in `_checkpoint` under the table path, so the table and its
checkpoint are always replaced and dropped together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartilha.session import local_defaults
from cartilha.sources.lake import empty_table
from cartilha.sources.storage import ManagedFolder
from cartilha.sources.upserts import KeyedTable

# Use RocksDB because some jobs keep state for every row seen, which exceeds the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def append_to(
    stream_df: DataFrame,
    path: str,
    interval: str | None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append using Spark's file sink, whose metadata log commits each batch exactly once."""
    writer = stream_df.writeStream.format(file_format).options(
        path=path, ignoreNullFields=False
    )
    return _start_query(
        stream_df.sparkSession, writer.partitionBy(*partition_by), path, interval
    )


def upsert_into(
    stream_df: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Upsert each micro-batch into `table`. For aggregations, a batch holds the updated groups."""
    return start_foreach_batch(
        stream_df, table.path, interval, lambda df, _: table.upsert(df)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    interval: str | None,
    write_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch and its ID. The last batch is replayed on failure.

    Each batch is staged as Parquet first, so `write_batch` can read it repeatedly without touching
    the source or state store. This also enables adaptive query execution, which stateful streams
    do not support.
    """
    spark = stream_df.sparkSession

    def stage_and_write(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = ManagedFolder(spark, f"{path}/_scratch")
        try:
            batch_df.write.mode("append").parquet(staging_dir.path)
            write_batch(
                spark.read.schema(batch_df.schema).parquet(staging_dir.path), batch_id
            )
        finally:
            staging_dir.remove()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(stage_and_write)
    return _start_query(spark, writer, path, interval)


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch idempotently by writing to a per-batch directory that a replay overwrites."""
    batch_df.write.mode("overwrite").parquet(get_batch_path(path, batch_id))


def get_batch_path(path: str, batch_id: int) -> str:
    """Return the directory that `append_batch` writes a batch to."""
    return f"{path}/batch={batch_id}"


@dataclass(frozen=True)
class BatchStateTable:
    """A small table that persists state between micro-batches.

    Jobs that process a key's events in order use it instead of per-key state, which would send all
    events for a hot key to a single task. Writes alternate between two directories, so a replayed
    batch can still read the previous batch's state.
    """

    spark: SparkSession
    table_path: str
    columns: str

    def received(self, batch_id: int) -> DataFrame:
        """Read the previous batch's state, or return an empty DataFrame for the first batch."""
        schema = StructType.fromDDL(self.columns)
        if batch_id == 0:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._folder(batch_id - 1))

    def hand_on(self, batch_id: int, state_df: DataFrame) -> None:
        """Write the state for the next batch to read."""
        state_df.write.mode("overwrite").parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.table_path}/_carry/{batch_id % 2}"


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config on start, so the config can be restored afterwards.
    defaults = STATE_SETTINGS | local_defaults(spark)
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
