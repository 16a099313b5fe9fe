"""Connected components of a graph given as an edge list.

The graph is contracted until no edges remain: in each iteration, every node merges into its
lowest-ranked neighbour. Ranking nodes by value contracts a star centred on its minimum node in one
step, but is slow on a path. So an iteration that fails to halve the edge count is followed by one
with a new pseudo-random ranking (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), which keeps the number of iterations logarithmic for any graph.

Every join here reads materialized tables and feeds a shuffle on a different key. This plan shape
lets adaptive query execution split the skewed partition of a high-degree node.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartilha.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with its `component`.

    A component is identified by an arbitrary member node. Nodes with only self-loops are omitted.
    """
    edges, edge_count = _materialize_distinct_edges(edges.toDF("a", "b"))
    mappings, has_stalled = [], False
    while edge_count:
        mapping = materialize(
            _min_neighbours(edges, len(mappings) if has_stalled else None)
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = edges.join(mapping.toDF(endpoint, "component"), endpoint)
            edges = joined.withColumn(endpoint, F.col("component")).drop("component")
        edges, remaining_count = _materialize_distinct_edges(edges)
        edge_count, has_stalled = remaining_count, remaining_count > edge_count / 2

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(labels) if mappings else labels


def _materialize_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    observation = Observation()
    materialized = materialize(
        canonical_edges.distinct().observe(observation, F.count("*").alias("links"))
    )
    return materialized, observation.get["links"]


def _min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by hash if seeded, else value."""
    ranks = {
        endpoint: F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("a", "b")
    }
    ranked = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )
