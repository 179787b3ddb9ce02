"""A balanced kd-tree with vectorized batch queries."""

from __future__ import annotations

import numpy as np

from clickcast.llm.arrays import mix64, lengths_to_offsets


class KdTree:
    """A kd-tree built from ``depth`` levels of median splits along the highest-variance axis.

    Node 1 is the root, and node n has children 2n and 2n + 1. Leaf ``i`` holds the points
    ``order[leaf_offsets[i]:leaf_offsets[i + 1]]``. Bounding boxes are closed, and points on a splitting plane may go to
    either child, so even duplicate points are distributed evenly.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = min(depth, max(len(points).bit_length() - 1, 0))
        num_leaves = 1 << self.depth
        self._axes = np.zeros(num_leaves, np.int64)
        self._cuts = np.zeros(num_leaves)
        self._ties_left = np.zeros(num_leaves)
        self._highs = np.full((2 * num_leaves, points.shape[1]), np.inf)
        self._lows = -self._highs
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            indices = indices_by_node.pop(node)
            axis = points[indices].var(axis=0).argmax()
            mid = len(indices) // 2
            indices = indices[np.argsort(points[indices, axis], kind="stable")]
            split_value = points[indices[mid], axis]
            tied = points[indices, axis] == split_value
            self._axes[node], self._cuts[node], self._ties_left[node] = (
                axis,
                split_value,
                tied[:mid].sum() / tied.sum(),
            )
            children = [2 * node, 2 * node + 1]
            self._lows[children], self._highs[children] = (
                self._lows[node],
                self._highs[node],
            )
            self._highs[2 * node, axis] = self._lows[2 * node + 1, axis] = split_value
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[:mid],
                indices[mid:],
            )
        self.order = np.concatenate(list(indices_by_node.values()))
        self.leaf_offsets = lengths_to_offsets(
            np.array([len(indices) for indices in indices_by_node.values()])
        )

    def leaf_of(self, points: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return a leaf containing each point. The 64-bit keys break ties in the proportions seen at build time."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            keys = mix64(keys + nodes.view(np.uint64))
            values = points[np.arange(len(points)), self._axes[nodes]]
            splits = self._cuts[nodes]
            nodes = 2 * nodes + np.where(
                values == splits,
                keys / 2.0**64 >= self._ties_left[nodes],
                values > splits,
            )
        return nodes - (1 << self.depth)

    def leaves_near(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the leaves within each point's radius, nearest first.

        Returns the leaf indices, their squared distances and the number of leaves per point.
        """
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for _ in range(self.depth):
            point_idx = np.repeat(point_idx, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            deltas = points[point_idx] - np.clip(
                points[point_idx], self._lows[nodes], self._highs[nodes]
            )
            sq_dists = np.einsum("ij,ij->i", deltas, deltas)
            in_radius = sq_dists <= squared_radii[point_idx]
            point_idx = point_idx[in_radius]
            nodes = nodes[in_radius]
            sq_dists = sq_dists[in_radius]
        order = np.lexsort((sq_dists, point_idx))
        return (
            nodes[order] - (1 << self.depth),
            sq_dists[order],
            np.bincount(point_idx, minlength=len(points)),
        )
