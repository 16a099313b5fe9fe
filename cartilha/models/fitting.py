"""Shared utilities for iterative fitting: distributed per-year sums and Newton's method.

All years are fitted together, so each iteration runs one Spark job instead of one per year.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.small import collect_small
from cartilha.sources.scratch import materialize

# The value, gradient and Hessian of an objective at a given point.
Derivatives = tuple[float, np.ndarray, np.ndarray]


class CellBatch:
    """A batch of grouped cells stored as flat arrays, with each group's cells contiguous."""

    def __init__(self, groups: pa.ListArray):
        sizes = groups.value_lengths().to_numpy()
        self._cells = groups.flatten()
        self._starts = np.cumsum(sizes) - sizes
        self.group_count = len(sizes)
        self.group = np.repeat(np.arange(self.group_count), sizes)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._cells.field(name).to_numpy().astype(float)

    def positions(self, name: str, labels: list[str]) -> np.ndarray:
        """Encode the string field `name` of each cell as an index into `labels`."""
        return pc.index_in(self._cells.field(name), pa.array(labels)).to_numpy()

    def group_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-cell values by group."""
        return np.add.reduceat(values, self._starts)


def pack_groups(cells: DataFrame, group_col: str) -> DataFrame:
    """Materialize one row per year and `group_col`, collecting other columns into a `cells` array.

    Later passes can then process each group without a shuffle. Groups must be small, e.g. one cell
    per model term.
    """
    cell_struct = F.struct(*cells.drop("ano", group_col).columns)
    packed_df = cells.groupBy("ano", group_col).agg(
        F.collect_list(cell_struct).alias("cells")
    )
    return materialize(packed_df.drop(group_col))


def sum_by_year(
    packed_df: DataFrame,
    map_fn: Callable[[CellBatch, Any], np.ndarray],
    parameters: Mapping[int, Any],
) -> dict[int, np.ndarray]:
    """Apply `map_fn` to the packed groups of each year in `parameters` and sum the vectors."""

    def map_batch_by_year(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for year in parameters.keys() & batch["ano"].unique().to_pylist():
            cells = CellBatch(batch["cells"].filter(pc.equal(batch["ano"], year)))
            yield year, map_fn(cells, parameters[year])

    return sum_vectors(packed_df, map_batch_by_year)


def sum_vectors(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Apply `map_fn` to each record batch and sum the resulting vectors by key.

    Each task emits one partial sum per key, and Spark aggregates those element-wise, so no single
    process has to receive a vector from every task.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for key, vector in map_fn(batch):
                totals[key] += vector
        for key, total in totals.items():
            keys = np.full(total.size, key)
            positions = np.arange(total.size)
            yield pa.record_batch({"key": keys, "position": positions, "value": total})

    sums_df = (
        df.mapInArrow(aggregate_partition, "key long, position long, value double")
        .groupBy("key", "position")
        .agg(F.sum("value"))
    )
    vectors = defaultdict(list)
    for key, _, value in sorted(collect_small(sums_df, "model terms")):
        vectors[key].append(value)
    return {key: np.array(values) for key, values in vectors.items()}


def minimize(
    objective_fn: Callable[[dict], Mapping[Hashable, Derivatives]],
    initial_points: Mapping[Hashable, np.ndarray],
    tolerance: float = 1e-6,
    longest_step: float = 2.0,
    max_iter: int = 200,
) -> dict:
    """Minimise several independent objectives by Newton's method, evaluating them together.

    Backtracks when a step does not reduce its objective. An objective has converged once its step
    is below `tolerance`, leaving an error of roughly the square of that step.
    """
    candidates = dict(initial_points)
    accepted = {}
    solutions = {}
    for _ in range(max_iter):
        if not candidates:
            return solutions
        for key, (value, gradient, hessian) in objective_fn(dict(candidates)).items():
            point, best_value = accepted.get(key, (None, np.inf))
            if value <= best_value + 1e-12 * abs(best_value):
                point = candidates[key]
                step = _newton_step(gradient, hessian, longest_step)
                accepted[key] = point, value
            else:
                step = (candidates[key] - point) / 4
            candidates[key] = point + step
            if np.abs(step).max() < tolerance:
                solutions[key] = candidates.pop(key)
    raise ArithmeticError(
        f"No convergence in {max_iter} passes for {sorted(candidates)}."
    )


def _newton_step(
    gradient: np.ndarray, hessian: np.ndarray, longest_step: float
) -> np.ndarray:
    """Return a bounded descent step, handling negative curvature and skipping flat directions."""
    eigvals, eigvecs = np.linalg.eigh((hessian + hessian.T) / 2)
    eigvals = np.abs(eigvals)
    is_nonzero = eigvals > 1e-13 * eigvals.max()
    step = -eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ gradient / eigvals[is_nonzero]
    )
    return step / max(1.0, np.abs(step).max() / longest_step)
