"""Scan vectors one block of dimensions at a time, pruning most candidates early.

After a random rotation, the leading dimensions of a difference vector are an unbiased sample of all
its dimensions. A partial distance can therefore reject a candidate at a chosen significance level
(Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search with Reliable and Efficient
Distance Comparison Operations", 2023). The test here uses the exact Beta distribution of the sampled
fraction of the squared distance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from parcelworks.llm.arrays import ranges, run_start_mask
from parcelworks.llm.vectors import squared_projection_threshold

# Well above the float32 rounding error of a squared distance between unit vectors.
_PRUNING_TOLERANCE = 1e-4
# Dense matrix products are cheaper than indexing individual pairs until only this fraction remains.
_SPARSE_DENSITY_THRESHOLD = 1 / 16


def rejection_bounds(block_widths: Sequence[int], significance: float) -> list[float]:
    """Return, per block, the cumulative squared-distance fraction exceeded with probability ``significance``."""
    return [
        squared_projection_threshold(num_dims, sum(block_widths), significance)
        for num_dims in np.cumsum(block_widths)
    ]


def filter_candidate_pairs(
    query_blocks: Sequence[np.ndarray],
    candidate_blocks: Sequence[np.ndarray],
    min_cosines: np.ndarray,
    bounds: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may meet their threshold in ``min_cosines``.

    ``query_blocks`` and ``candidate_blocks`` hold rotated unit vectors, one matrix per block of dimensions.
    """
    sq_radius = (2 - 2 * min_cosines.clip(-1e6, 2) + _PRUNING_TOLERANCE).astype(
        np.float32
    )
    sq_distance = np.zeros_like(sq_radius)
    is_active = np.ones(sq_radius.shape, bool)
    blocks = zip(query_blocks, candidate_blocks, bounds)
    for queries, candidates, bound in blocks:
        sq_distance += (
            _squared_row_norms(queries)[:, None]
            + _squared_row_norms(candidates)
            - 2 * queries @ candidates.T
        )
        is_active &= sq_distance <= bound * sq_radius
        if np.count_nonzero(is_active) < _SPARSE_DENSITY_THRESHOLD * is_active.size:
            break
    rows, cols = np.nonzero(is_active)
    sq_distance = sq_distance[rows, cols]
    sq_radius = sq_radius[rows, cols]
    for queries, candidates, bound in blocks:
        sq_distance += _squared_row_norms(queries[rows] - candidates[cols])
        is_active = sq_distance <= bound * sq_radius
        rows = rows[is_active]
        cols = cols[is_active]
        sq_distance = sq_distance[is_active]
        sq_radius = sq_radius[is_active]
    return rows, cols


class TopKCandidates:
    """Track the top ``k`` candidates per query, ordered by descending score, then ascending id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        """``min_scores`` holds a lower bound on each query's top ``k`` scores, or ``-inf`` if unknown."""
        self.floors = min_scores.copy()
        self._k = k
        self._found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Buffer scored candidates, raising the lower bounds once enough accumulate to justify a sort."""
        meets_bound = scores >= self.floors[query_idx]
        self._found.append(
            (query_idx[meets_bound], ids[meets_bound], scores[meets_bound])
        )
        self._unsorted += np.count_nonzero(meets_bound)
        if 2 * self._unsorted >= self._k * len(self.floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compact the buffer to the top ``k`` per query and return their query indices, ids and scores."""
        query_idx, ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = ranges(
            0,
            np.diff(
                np.flatnonzero(run_start_mask(query_idx[order])), append=len(order)
            ),
        )
        kth_idx = order[ranks == self._k - 1]
        order = order[ranks < self._k]
        self.floors[query_idx[kth_idx]] = scores[kth_idx]
        self._found, self._unsorted = [(query_idx[order], ids[order], scores[order])], 0
        return self._found[0]


def _squared_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
