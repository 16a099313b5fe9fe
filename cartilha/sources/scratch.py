"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Every executor can reach that folder, so what is written there survives the loss of any of them.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartilha.session import is_local
from cartilha.sources import storage

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartilha-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> storage.ManagedFolder:
    """Create a checkpoint subdirectory that is deleted on application exit, if not earlier."""
    scratch_dir = storage.ManagedFolder(spark, checkpoint_folder(spark))
    scratch_dir.remove_at_exit()
    return scratch_dir


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Downstream steps then see consistent values without recomputation, and joins are planned with
    accurate size statistics. By default, files go to a new directory that is deleted on
    application exit. Long-running jobs should pass a `path` instead, which each call overwrites.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark).path
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
