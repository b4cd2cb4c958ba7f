"""A k-d tree with priority search, which yields leaves in order of distance (Arya and Mount, 1993)."""

import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """Partition all of space into at least ``min_leaves`` cells by median splits on the highest-variance axis.

    Node 1 is the root, and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    def __init__(self, points: np.ndarray, min_leaves: int) -> None:
        self._depth = (max(min_leaves, 1) - 1).bit_length()
        self.leaves = 2**self._depth
        self._axes, self._cuts = [0] * self.leaves, [0.0] * self.leaves
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < self.leaves and len(node_points):
                axis = self._axes[node] = int(node_points.var(axis=0).argmax())
                threshold = self._cuts[node] = float(np.median(node_points[:, axis]))
                in_right = node_points[:, axis] > threshold
                stack += [
                    (2 * node, node_points[~in_right]),
                    (2 * node + 1, node_points[in_right]),
                ]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        axes = np.array(self._axes)
        thresholds = np.array(self._cuts)
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, axes[nodes]] > thresholds[nodes])
        return nodes - self.leaves

    def nearest_leaves(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Lazily yield ``(squared_distance, leaf_index)``, nearest first by distance from ``point`` to each cell."""
        coordinates = point.tolist()
        heap = [(0.0, 1, [0.0] * len(coordinates))]
        while heap:
            sq_distance, node, sq_offsets = heapq.heappop(heap)
            while node < self.leaves:
                axis = self._axes[node]
                offset = coordinates[axis] - self._cuts[node]
                node = 2 * node + (offset > 0)
                far_sq_offsets = [
                    *sq_offsets[:axis],
                    offset * offset,
                    *sq_offsets[axis + 1 :],
                ]
                heapq.heappush(heap, (sum(far_sq_offsets), node ^ 1, far_sq_offsets))
            yield sq_distance, node - self.leaves
