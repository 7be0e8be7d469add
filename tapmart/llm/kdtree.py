"""A balanced kd-tree over a bounded number of low-dimensional points, for use within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# One entry per tree level, holding the split axis and threshold of each node at that level.
Splits = list[tuple[np.ndarray, np.ndarray]]


class KdTree:
    """Splits a non-empty point set at the median of the highest-variance axis until all leaves fit ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self._points = points
        self.splits: Splits = []
        self.leaves = [np.arange(len(points))]
        while len(self.leaves[-1]) > leaf_size and len(self.leaves[0]) > 1:
            axes, thresholds, child_pairs = zip(
                *map(self._halve, self.leaves), strict=True
            )
            self.splits.append((np.array(axes), np.array(thresholds)))
            self.leaves = [child for pair in child_pairs for child in pair]
        self._low = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self._high = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def outward(
        self, queries: np.ndarray, get_squared_radii: Callable[[], np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run a batched radius search, yielding query indices, point indices and a mask of the pairs in range.

        Each query visits leaves nearest first, in rounds of increasing size, and stops at the first leaf
        outside its radius. Radii may shrink, so ``get_squared_radii`` is called before each round.
        """
        leaf_distances = np.array(
            [squared_box_distances(query, self._low, self._high) for query in queries]
        )
        leaf_ranks = leaf_distances.argsort(axis=1).argsort(axis=1)
        rank_limit = 0
        while (
            pending := (leaf_ranks >= rank_limit)
            & (leaf_distances <= (squared_radii := get_squared_radii()[:, None]))
        ).any():
            rank_limit = 4 * rank_limit + 1
            to_visit = pending & (leaf_ranks < rank_limit)
            for leaf in np.flatnonzero(to_visit.any(axis=0)):
                query_indices = np.flatnonzero(to_visit[:, leaf])
                point_indices = self.leaves[leaf]
                in_radius = (
                    _squared_distances(
                        queries[query_indices], self._points[point_indices]
                    )
                    <= squared_radii[query_indices]
                )
                query_mask = in_radius.any(axis=1)
                point_mask = in_radius.any(axis=0)
                yield query_indices[query_mask], point_indices[point_mask], in_radius[
                    query_mask
                ].compress(point_mask, axis=1)

    def _halve(self, indices: np.ndarray) -> tuple[int, float, list[np.ndarray]]:
        axis = self._points[indices].var(axis=0).argmax()
        middle = len(indices) // 2
        indices = indices[self._points[indices, axis].argpartition(middle)]
        return axis, self._points[indices[middle], axis], np.split(indices, [middle])


def find_leaves(points: np.ndarray, splits: Splits) -> np.ndarray:
    """Return each point's leaf index in the tree defined by ``splits``."""
    nodes = np.zeros(len(points), np.int32)
    for axes, thresholds in splits:
        nodes = 2 * nodes + (
            points[np.arange(len(points)), axes[nodes]] >= thresholds[nodes]
        )
    return nodes


def squared_box_distances(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from ``point`` to each bounding box with corners ``low`` and ``high``."""
    axis_distances = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left @ (-2 * right.T)
        + (left**2).sum(axis=1, keepdims=True)
        + (right**2).sum(axis=1)
    )
