"""A kd-tree for incremental nearest-neighbour search, yielding points in order of distance.

All trees are balanced and stored in arrays: node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Splits(NamedTuple):
    """The split axis and split value of each internal node."""

    axes: np.ndarray
    values: np.ndarray

    @property
    def leaf_count(self) -> int:
        return len(self.axes)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf whose region contains each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.leaf_count.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] >= self.values[nodes])
        return nodes - self.leaf_count


class BoxTree:
    """A bounding box hierarchy, built bottom-up from the leaf boxes.

    An empty leaf has lower bounds of ``inf`` and upper bounds of ``-inf``.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        self._first_leaf = len(lows)
        self._lows = np.vstack([lows, lows])
        self._highs = np.vstack([highs, highs])
        for node in range(self._first_leaf - 1, 0, -1):
            self._lows[node] = self._lows[2 * node : 2 * node + 2].min(axis=0)
            self._highs[node] = self._highs[2 * node : 2 * node + 2].max(axis=0)

    def within(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (query, leaf) index pairs for boxes within each query's squared radius."""
        rows = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        for _ in range(self._first_leaf.bit_length() - 1):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            box_dists = _squared_box_distances(
                self._lows[nodes], self._highs[nodes], queries[rows]
            )
            in_radius = box_dists <= sq_radii[rows]
            rows, nodes = rows[in_radius], nodes[in_radius]
        return rows, nodes - self._first_leaf


class KdTree:
    """A kd-tree with large leaves, since NumPy computes a few hundred distances as fast as one."""

    def __init__(self, points: np.ndarray, leaf_size: int = 256) -> None:
        self._first_leaf = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self._lows = np.zeros((2 * self._first_leaf, points.shape[1]))
        self._highs = np.zeros_like(self._lows)
        self.splits = Splits(
            np.zeros(self._first_leaf, np.int64), np.zeros(self._first_leaf)
        )
        members = {1: np.arange(len(points))}
        for node in range(1, 2 * self._first_leaf):
            node_points = points[members[node]]
            self._lows[node], self._highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                axis = np.argmax(self._highs[node] - self._lows[node])
                mid = len(node_points) // 2
                partitioned = members.pop(node)[
                    np.argpartition(node_points[:, axis], mid)
                ]
                members[2 * node], members[2 * node + 1] = (
                    partitioned[:mid],
                    partitioned[mid:],
                )
                self.splits.axes[node] = axis
                self.splits.values[node] = points[partitioned[mid], axis]
        self._leaves = {
            node: (indices, points[indices]) for node, indices in members.items()
        }

    def nearest_first(
        self, query: np.ndarray, sq_radius: float = np.inf
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of point indices and squared distances, in globally ascending distance.

        Nodes are expanded lazily in best-first order. A point is yielded once no unvisited node can
        contain a closer one. Iteration may stop early once all points within the squared distance
        ``sq_radius`` have been yielded.
        """
        heap = [(0.0, 1)]
        indices, distances = [], []
        flush_threshold = 1
        while heap:
            _, node = heapq.heappop(heap)
            if node < self._first_leaf:
                children = slice(2 * node, 2 * node + 2)
                box_dists = _squared_box_distances(
                    self._lows[children], self._highs[children], query
                )
                for child, lower_bound in enumerate(box_dists, 2 * node):
                    heapq.heappush(heap, (float(lower_bound), child))
                continue
            leaf_indices, points = self._leaves[node]
            indices.append(leaf_indices)
            distances.append(squared_norms(points - query))
            if len(indices) >= flush_threshold or not heap:
                merged_dists = np.concatenate(distances)
                order = np.argsort(merged_dists)
                merged_indices = np.concatenate(indices)[order]
                merged_dists = merged_dists[order]
                cutoff = (
                    np.searchsorted(merged_dists, heap[0][0], "right")
                    if heap
                    else len(merged_dists)
                )
                yield merged_indices[:cutoff], merged_dists[:cutoff]
                if heap and heap[0][0] > sq_radius:
                    return
                indices = [merged_indices[cutoff:]]
                distances = [merged_dists[cutoff:]]
                flush_threshold *= 2


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_box_distances(
    lows: np.ndarray, highs: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each box to its point, or 0 if the point is inside."""
    return squared_norms(np.maximum(np.maximum(lows - points, points - highs), 0))
