"""Cluster municipalities by their distribution of students across the nine score levels.

Uses k-means with deterministic initialisation: equal-sized groups ordered by mean level. MLlib's
k-means does not accept initial centroids, and its random initialisation depends on partitioning.
This initialisation makes the result reproducible and never worse than grouping by mean level.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import finite
from cartilha.models.fitting import sum_vectors
from cartilha.operators.ordered import running_sum
from cartilha.schema import LEVEL_SHARES, MUNICIPALITY_YEAR
from cartilha.sources.scratch import materialize

_LEVELS = np.arange(len(LEVEL_SHARES))
# Distances to a centroid below this threshold are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-9


def level_profiles(results_df: DataFrame) -> DataFrame:
    """Average the complete, deduplicated shares in normalised results per municipality-year."""
    shares = [finite(name).alias(name) for name in LEVEL_SHARES]
    complete_df = results_df.select(*MUNICIPALITY_YEAR, *shares).dropna().distinct()
    return complete_df.groupBy(*MUNICIPALITY_YEAR).agg(
        *[F.avg(n).alias(n) for n in LEVEL_SHARES]
    )


def cluster_level_profiles(
    results_df: DataFrame, num_clusters: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return each municipality-year's `cluster_id` and `distance` to that cluster's mean profile.

    Clusters are numbered by ascending mean level. Iteration stops when the fraction of profiles
    that would be reassigned to another cluster is at most `tolerance`.
    """
    profiles_df = materialize(level_profiles(results_df))
    # Invariant: profiles are assigned to the nearest of `centroids`; `means` holds the cluster means.
    centroids = _init_centroids(profiles_df, num_clusters)
    means, _ = _update_centroids(profiles_df, centroids, centroids)
    # Every reassignment lowers the sum of squared distances, so the loop terminates.
    while means:
        next_centroids = means | _reseed_empty_cluster(
            profiles_df, centroids, means, num_clusters
        )
        next_means, reassigned_fraction = _update_centroids(
            profiles_df, next_centroids, centroids
        )
        if reassigned_fraction <= tolerance and len(next_centroids) == len(means):
            break
        centroids, means = next_centroids, next_means
    return _assign_clusters(profiles_df, centroids, means).drop(*LEVEL_SHARES)


def _init_centroids(profiles_df: DataFrame, num_clusters: int) -> dict[int, np.ndarray]:
    mean_level = sum(level * F.col(name) for level, name in enumerate(LEVEL_SHARES))
    sort_cols = ["mean_level", *MUNICIPALITY_YEAR]
    ranked_df = running_sum(
        profiles_df.withColumn("mean_level", mean_level), [], sort_cols, F.lit(1)
    )
    cluster = F.floor((F.col("running") - 1) * num_clusters / F.col("total"))
    return {
        row[0]: np.array(row[1:])
        for row in ranked_df.groupBy(cluster).avg(*LEVEL_SHARES).collect()
    }


def _update_centroids(
    profiles_df: DataFrame, centroids: dict, prev_centroids: dict
) -> tuple[dict, float]:
    """Return each non-empty cluster's mean and the fraction reassigned since `prev_centroids`."""

    def sum_by_cluster(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        shares = _to_share_matrix(batch)
        assignments = _find_nearest_centroid(shares, centroids)
        is_reassigned = assignments != _find_nearest_centroid(shares, prev_centroids)
        row_stats = np.column_stack([np.ones(len(shares)), is_reassigned, shares])
        for cluster in np.unique(assignments):
            yield cluster, row_stats[assignments == cluster].sum(axis=0)

    sums = sum_vectors(profiles_df, sum_by_cluster)
    num_profiles, num_reassigned = (
        sum(total[i] for total in sums.values()) for i in (0, 1)
    )
    means = {cluster: total[2:] / total[0] for cluster, total in sums.items()}
    return means, num_reassigned / max(num_profiles, 1)


def _reseed_empty_cluster(
    profiles_df: DataFrame, centroids: dict, means: dict, num_clusters: int
) -> dict:
    """Reseed one empty cluster, if any, with the profile farthest from its cluster mean."""
    empty_clusters = set(range(num_clusters)) - set(means)
    if not empty_clusters:
        return {}
    farthest = F.max(F.struct("distance", *LEVEL_SHARES))
    distance, *shares = (
        _assign_clusters(profiles_df, centroids, means).agg(farthest).first()[0]
    )
    return (
        {min(empty_clusters): np.array(shares)}
        if distance > _DISTANCE_TOLERANCE
        else {}
    )


def _assign_clusters(profiles_df: DataFrame, centroids: dict, means: dict) -> DataFrame:
    ordered_clusters = sorted(means, key=lambda cluster: means[cluster] @ _LEVELS)
    ordered_means = np.array([means[cluster] for cluster in ordered_clusters])

    def add_cluster_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = _to_share_matrix(batch)
            cluster_ids = (
                _find_nearest_centroid(shares, centroids)[:, None] == ordered_clusters
            ).argmax(axis=1)
            distances = np.linalg.norm(shares - ordered_means[cluster_ids], axis=1)
            labelled_batch = batch.append_column("cluster_id", pa.array(cluster_ids))
            yield labelled_batch.append_column("distance", pa.array(distances))

    new_cols = {"cluster_id": F.lit(0).cast("long"), "distance": F.lit(0.0)}
    return profiles_df.mapInArrow(
        add_cluster_columns, profiles_df.withColumns(new_cols).schema
    )


def _to_share_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in LEVEL_SHARES])


def _find_nearest_centroid(shares: np.ndarray, centroids: dict) -> np.ndarray:
    cluster_ids = np.array(sorted(centroids))
    squared_distances = [
        np.square(shares - centroids[cluster]).sum(axis=1) for cluster in cluster_ids
    ]
    return cluster_ids[np.argmin(squared_distances, axis=0)]
