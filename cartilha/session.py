"""SparkSession configuration tuned for the data lake jobs.

These settings do not affect results; every job also runs in an externally created session.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Write timestamps that other engines read natively and that support min/max statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per state and year. By default, Spark falls back to sort-based
    # aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A full run generates more classes than the default cache size of 100, and reuses many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("cartilha").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in local_defaults(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the config defaults for local mode: one shuffle partition per core.

    Each of Spark's default 200 partitions would need its own state store.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(num_cores)} if is_local(spark) else {}
