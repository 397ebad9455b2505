"""A k-d tree with batched queries, used within each task of the nearest-neighbour join.

This module is pickled by value for the Python workers and must not import anything else from the library.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF_SIZE = 32
QUERY_BATCH_SIZE = 512
# Distances within this tolerance of the k-th distance are returned as ties for the caller to break.
TIE_TOLERANCE = 1e-7


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


@dataclass
class KdTree:
    """A k-d tree in breadth-first order. Points descend to ``child + (point[axis] > cut)``; a leaf is its own child."""

    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    low: np.ndarray
    high: np.ndarray
    size: np.ndarray
    start: np.ndarray
    order: np.ndarray
    depth: int

    @classmethod
    def build(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> Self:
        """Build a tree by splitting nodes larger than ``leaf_points`` near the median of their widest axis."""
        order = np.arange(len(points))
        spans, nodes = [(0, len(points), 0)], []
        for node, (start, stop, depth) in enumerate(spans):
            point_idx = order[start:stop]
            node_points = points[point_idx]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            axis = int(np.argmax(high - low))
            split_value, child = np.inf, node
            if len(point_idx) > leaf_points and high[axis] > low[axis]:
                values = np.sort(node_points[:, axis])
                split_candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
                split_idx = int(
                    split_candidates[
                        np.argmin(np.abs(2 * split_candidates - len(values)))
                    ]
                )
                split_value = values[split_idx - 1]
                child = len(spans)
                order[start:stop] = point_idx[
                    np.argsort(node_points[:, axis] > split_value, kind="stable")
                ]
                spans += [
                    (start, start + split_idx, depth + 1),
                    (start + split_idx, stop, depth + 1),
                ]
            nodes.append((axis, split_value, child, low, high, stop - start, start))
        return cls(*map(np.array, zip(*nodes)), order, spans[-1][2])

    def refit(self, leaves: list[int], low: list, high: list, size: list[int]) -> None:
        """Update a tree built from a sample with the leaf bounding boxes and point counts of the full dataset."""
        self.low[leaves], self.high[leaves], self.size[leaves] = low, high, size
        for node in np.flatnonzero(np.isfinite(self.cut))[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            self.low[node], self.high[node] = self.low[children].min(axis=0), self.high[
                children
            ].max(axis=0)
            self.size[node] = self.size[children].sum()

    def leaves_in_reach(
        self, queries: np.ndarray, reach: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the leaves that may hold its ``k`` nearest points. Shrinks the ``reach`` radii in place."""
        query_idx = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=int)
        results = [(query_idx[:0], node[:0])]
        while len(query_idx):
            low_gap = self.low.take(node, axis=0)
            high_gap = queries.take(query_idx, axis=0)
            low_gap -= high_gap
            high_gap -= self.high.take(node, axis=0)
            has_k_points = self.size[node] >= k
            np.minimum.at(
                reach,
                query_idx[has_k_points],
                _row_norms(np.minimum(low_gap, high_gap))[has_k_points],
            )
            box_offsets = np.maximum(
                np.maximum(low_gap, high_gap, out=high_gap), 0, out=high_gap
            )
            in_radius = _row_norms(box_offsets) <= reach[query_idx] + TIE_TOLERANCE
            query_idx = query_idx[in_radius]
            node = node[in_radius]
            is_leaf = self.child[node] == node
            results.append((query_idx[is_leaf], node[is_leaf]))
            query_idx = np.repeat(query_idx[~is_leaf], 2)
            node = (self.child[node[~is_leaf], None] + (0, 1)).ravel()
        return tuple(map(np.concatenate, zip(*results)))

    def nearest(
        self, points: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Find each query's ``k`` nearest points within its search radius ``reach``, including ties.

        Returns query indices, point indices and distances. Shrinks ``reach`` in place.
        """
        results = []
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[start : start + QUERY_BATCH_SIZE]
            batch_radii = reach[start : start + QUERY_BATCH_SIZE]
            self._scan(
                points,
                batch,
                batch_radii,
                k,
                np.arange(len(batch)),
                self._home_leaves(batch),
            )
            query_leaf_pairs = self.leaves_in_reach(batch, batch_radii, k)
            query_idx, point_idx, distance = self._scan(
                points, batch, batch_radii, k, *query_leaf_pairs
            )
            results.append((query_idx + start, point_idx, distance))
        return tuple(map(np.concatenate, zip(*results)))

    def _home_leaves(self, queries: np.ndarray) -> np.ndarray:
        query_idx = np.arange(len(queries))
        node = np.zeros(len(queries), dtype=int)
        for _ in range(self.depth):
            node = self.child[node] + (
                queries[query_idx, self.axis[node]] > self.cut[node]
            )
        return node

    def _scan(
        self, points, queries, reach, k, query_idx, leaf_idx
    ) -> tuple[np.ndarray, ...]:
        sizes = self.size[leaf_idx]
        positions = np.repeat(
            self.start[leaf_idx] - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        query_idx = np.repeat(query_idx, sizes)
        point_idx = self.order[positions]
        offsets = points.take(point_idx, axis=0)
        offsets -= queries.take(query_idx, axis=0)
        distance = _row_norms(offsets)
        candidates = np.flatnonzero(distance <= reach[query_idx] + TIE_TOLERANCE)
        candidates = candidates[np.argsort(distance[candidates])]
        # NumPy sorts 16-bit integers in linear time, so two sorts are several times faster than one sort on both keys.
        candidates = candidates[
            np.argsort(
                query_idx[candidates].astype(np.min_scalar_type(len(queries))),
                kind="stable",
            )
        ]
        query_idx = query_idx[candidates]
        point_idx = point_idx[candidates]
        distance = distance[candidates]
        is_kth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) == k - 1
        )
        np.minimum.at(reach, query_idx[is_kth], distance[is_kth])
        in_radius = distance <= reach[query_idx] + TIE_TOLERANCE
        return query_idx[in_radius], point_idx[in_radius], distance[in_radius]
