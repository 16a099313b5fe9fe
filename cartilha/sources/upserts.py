"""Upserts into plain partitioned Parquet or JSON tables."""

import re
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.joins import lookup
from cartilha.operators.ordered import top_n_per_group
from cartilha.operators.small import collect_small
from cartilha.sources import storage
from cartilha.sources.lake import MissingTableError, read_or_empty, replace_partitions

# Recommended `slack` (compaction threshold) for a large table with frequent small upserts.
SLACK = 0.25

# Each task writes one file per table partition that it has rows for. Above this many partitions,
# rebalance by the partition column first to avoid small files.
_FEW_PARTITIONS = 4
# Compact a partition after this many appends, however small, to limit the number of files.
_MAX_APPENDS = 200
# The time a row was appended; null after compaction.
_APPENDED_AT = "_appended_at"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Concurrent writers are not supported.

    The key must determine the value of the `partition` column, which must have low cardinality,
    such as years or days. Rows with the same key are deduplicated by keeping the first in `prefer`
    order, with ties resolved in favor of the latest upsert.

    Changes are appended to a partition until they exceed the fraction `slack` of its row count,
    and only then compacted, so the cost of an upsert scales with its size. Until then, superseded
    rows are filtered out only by `read`. With `slack=0`, the files always hold one row per key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition: str
    file_format: str = "parquet"
    prefer: Sequence[Column] = ()
    slack: float = 0.0

    def read(self) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame before the first upsert.

        Raises MissingTableError while a merge is pending.
        """
        if self._pending():
            raise MissingTableError(
                f"{self.path} is unfinished; run the job that writes it."
            )
        rows = self._all_rows()
        changed_keys = rows.dropna(subset=_APPENDED_AT).select(*self.keys)
        if not self.slack or changed_keys.isEmpty():
            return rows.drop(_APPENDED_AT)
        unchanged_rows, changed_rows = (
            lookup(rows, changed_keys.distinct(), self.keys, how, null_matches=True)
            for how in ("left_anti", "left_semi")
        )
        return unchanged_rows.unionByName(self._winners(changed_rows)).drop(
            _APPENDED_AT
        )

    def upsert(self, changes: DataFrame) -> None:
        """Upsert `changes` into the table. The DataFrame is evaluated more than once.

        Upserts are idempotent, so a job interrupted at any point can safely retry its last one.
        """
        self._finish_pending()
        change_counts = dict(
            collect_small(changes.groupBy(self.partition).count(), "partitions")
        )
        timestamped = changes.withColumn(_APPENDED_AT, F.lit(time.time_ns()))
        sizes, merge_partitions = self._read_sizes(), []
        for value, count in change_counts.items():
            row_count, slack_used = sizes.get(str(value), (0, 0))
            slack_used += max(count, int(self.slack * row_count / _MAX_APPENDS))
            sizes[str(value)] = row_count, slack_used
            if slack_used > self.slack * row_count:
                merge_partitions.append(value)

        if append_partitions := [
            value for value in change_counts if value not in merge_partitions
        ]:
            self._winners(
                timestamped.filter(self._is_in(append_partitions))
            ).write.save(
                self.path,
                self.file_format,
                "append",
                self.partition,
                ignoreNullFields=False,
            )
        if merge_partitions:
            merged_counts = self._merge(timestamped, merge_partitions)
            sizes |= {
                str(value): (count, 0)
                for value, count in zip(merge_partitions, merged_counts)
            }
        if self.slack and change_counts:
            lines = [
                f"{count} {slack_used} {value}\n"
                for value, (count, slack_used) in sizes.items()
            ]
            storage.write_text(self.spark, f"{self.path}/_merge/sizes", "".join(lines))

    def _merge(self, changes: DataFrame, partitions: list) -> list[int]:
        """Merge `changes` into `partitions`, keeping one row per key, and return their row counts.

        Spark deletes the old partition before moving the new one into place. The merged rows are
        therefore staged and marked as pending first, so an interrupted overwrite can be retried.
        """
        candidates = (
            self._all_rows().unionByName(changes).filter(self._is_in(partitions))
        )
        merged = self._winners(candidates).drop(_APPENDED_AT)
        observation = Observation()
        if len(partitions) > _FEW_PARTITIONS:
            merged = merged.hint("rebalance", self.partition)
        row_counts = F.array(
            *[F.count_if(self._is_in([value])) for value in partitions]
        )
        merged = merged.observe(observation, row_counts.alias("rows"))

        if storage.has_match(self.spark, f"{self.path}/{self.partition}=*"):
            staging_dir = storage.ManagedFolder(self.spark, f"{self.path}/_merge")
            merged.write.mode("append").parquet(staging_dir.path)
            storage.write_text(
                self.spark, f"{self.path}/_merge/pending", staging_dir.name
            )
            self._finish_pending()
            staging_dir.remove()
        else:
            replace_partitions(merged, self.path, self.partition, self.file_format)
        return observation.get["rows"]

    def _pending(self) -> str | None:
        return storage.read_text(self.spark, f"{self.path}/_merge/pending")

    def _finish_pending(self) -> None:
        if staging_name := self._pending():
            merged = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/_merge/{staging_name}"
            )
            replace_partitions(merged, self.path, self.partition, self.file_format)
            storage.write_text(self.spark, f"{self.path}/_merge/pending", "")

    def _read_sizes(self) -> dict[str, tuple[int, int]]:
        """Return the compacted row count and used slack for each partition.

        Losing these statistics only triggers an earlier compaction.
        """
        text = storage.read_text(self.spark, f"{self.path}/_merge/sizes") or ""
        entries = re.findall(r"(\d+) (\d+) (.*)\n", text)
        return {
            value: (int(row_count), int(slack_used))
            for row_count, slack_used, value in entries
        }

    def _all_rows(self) -> DataFrame:
        schema = StructType([*self.schema]).add(_APPENDED_AT, "long")
        return read_or_empty(self.spark, self.path, schema, self.file_format)

    def _winners(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(
            rows, self.keys, [*self.prefer, F.desc_nulls_last(_APPENDED_AT)]
        )

    def _is_in(self, partitions: list) -> Column:
        partition_col = F.col(self.partition)
        return partition_col.isin(partitions) | (
            partition_col.isNull() & (None in partitions)
        )
