"""Exact top-k search by dot product in a block-max inverted index.

The indexed vectors are split into blocks, and the index stores each term's maximum weight per block
(Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011). This gives an
upper bound on each block's scores. A query scans blocks in descending order of that bound, and
stops once no remaining block can improve its top k.
"""

import numpy as np

from cartilha.llm.arrays import (
    Sparse,
    expand_ranges,
    counts_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
)

BLOCK_SIZE = 128


class BlockMaxIndex:
    """Posting lists keyed by term and block, for non-negative vectors of dimension `terms`."""

    def __init__(self, vectors: Sparse, terms: int, block_size: int = BLOCK_SIZE):
        self.block_size = block_size
        self.blocks = -(-(len(vectors.offsets) - 1) // block_size)
        block_ids, slots = np.divmod(
            offsets_to_segment_ids(vectors.offsets), block_size
        )
        posting_keys = vectors.columns * self.blocks + block_ids
        order = np.argsort(posting_keys, kind="stable")
        self.slots = slots[order]
        self.weights = vectors.values[order]
        self.starts = counts_to_offsets(
            np.bincount(posting_keys, minlength=terms * self.blocks)
        )
        max_weights = reduce_segments(self.weights, self.starts, np.maximum)
        self.maxima = max_weights.reshape(terms, self.blocks).T.copy()

    def nearest(self, queries: Sparse, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top `k` vectors, highest score first.

        If fewer than `k` vectors share a term with the query, the remaining scores are 0 and their
        row indices should be ignored. Ties go to the vector scanned first.
        """
        upper_bounds = queries.times(self.maxima)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        rows = np.zeros((len(upper_bounds), k), np.int64)
        scores = np.zeros((len(upper_bounds), k))
        active = np.arange(len(upper_bounds))
        for rank in range(self.blocks):
            active = active[
                upper_bounds[active, block_order[active, rank]] > scores[active, -1]
            ]
            if not len(active):
                break
            block_ids = block_order[active, rank]
            candidates = block_ids[:, None] * self.block_size + np.arange(
                self.block_size
            )
            all_scores = np.hstack(
                [scores[active], self._scores(queries.take(active), block_ids)]
            )
            top_k = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            rows[active] = np.take_along_axis(
                np.hstack([rows[active], candidates]), top_k, axis=1
            )
        return rows, scores

    def _scores(self, queries: Sparse, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot product with every vector in its assigned block."""
        query_ids = offsets_to_segment_ids(queries.offsets)
        posting_keys = queries.columns * self.blocks + block_ids[query_ids]
        term_idx, postings = expand_ranges(
            self.starts[posting_keys], self.starts[posting_keys + 1]
        )
        products = queries.values[term_idx] * self.weights[postings]
        flat_idx = query_ids[term_idx] * self.block_size + self.slots[postings]
        return np.bincount(
            flat_idx, products, len(block_ids) * self.block_size
        ).reshape(len(block_ids), -1)
