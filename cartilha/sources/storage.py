"""Helpers for directory listings and small marker files on any storage that Spark supports.

PySpark has no file system API of its own, so these use the Hadoop FileSystem that the session
is already configured for.
"""

import re
import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, so it resolves the same outside the session."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(hadoop_fs.globStatus(hadoop_path))


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in hadoop_fs.globStatus(hadoop_path) or []
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(hadoop_fs.globStatus(hadoop_path) or [])


def files_fingerprint(spark: SparkSession, pattern: str) -> str:
    """Return a fingerprint that changes when the files matching a glob pattern are rewritten."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = hadoop_fs.globStatus(hadoop_path)
    if not statuses:
        return ""
    return f"{len(statuses)}:{statuses[0].getPath().getName()}:{statuses[0].getModificationTime()}"


def parquet_columns(spark: SparkSession, path: str) -> set[str] | None:
    """Return the lowercase column names of a Parquet file, or None if there is no file.

    For a directory, return the columns common to its first and last files. Only footers are read,
    so no Spark job is triggered.
    """
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, files_glob = _resolve_hadoop_path(spark, f"{path}/*.parquet")
    statuses = hadoop_fs.globStatus(
        hadoop_path if hadoop_fs.isFile(hadoop_path) else files_glob
    )
    if not statuses:
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    column_sets = []
    for file_index in {0, len(statuses) - 1}:
        footer = parquet.ParquetFileReader.readFooter(hadoop_conf, statuses[file_index])
        fields = footer.getFileMetaData().getSchema().getFields()
        column_sets.append(
            {fields.get(i).getName().lower() for i in range(fields.size())}
        )
    return set.intersection(*column_sets)


def task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `qualified_uri` to a PyArrow file system and path, as tasks have no session."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    hadoop_fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named scratch directory. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = f"scratch-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)
