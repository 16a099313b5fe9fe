"""Helpers for unioning DataFrames and running Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Like `union_all`, but prepend a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def run_concurrently(
    spark: SparkSession, jobs: dict[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent jobs concurrently, so that small ones don't leave the cluster idle.

    All jobs run to completion. If any fail, the first error in submission order is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: job.result() for name, job in futures.items()}
