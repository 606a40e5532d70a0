"""A balanced, array-backed kd-tree. Node 1 is the root, and node n has children 2n and 2n + 1."""

from collections.abc import Iterator

import numpy as np


def squared_distance_lower_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, minus the worst-case rounding error."""
    safety_factor = 1 - 4 * (left.shape[1] + 4) * np.finfo(float).eps
    bounds = (-2 * left) @ right.T
    bounds += safety_factor * np.einsum("ij,ij->i", left, left)[:, None]
    bounds += safety_factor * np.einsum("ij,ij->i", right, right)
    return np.where((bounds > 0) & (bounds < np.inf), bounds, 0)


class KdTree:
    """Splits the points at the median of their widest axis, `depth` levels deep. Every leaf must be non-empty."""

    def __init__(self, points: np.ndarray, depth: int):
        self.leaves, self._depth = 2**depth, depth
        self._rows = np.arange(len(points))
        self._axes, self._splits = np.zeros(self.leaves, int), np.zeros(self.leaves)
        self._low, self._high = np.zeros((2, 2 * self.leaves, points.shape[1]))
        self._starts, self._stops = np.zeros(2 * self.leaves, int), np.full(
            2 * self.leaves, len(points)
        )
        for node in range(1, 2 * self.leaves):
            start = self._starts[node]
            stop = self._stops[node]
            node_points = points[self._rows[start:stop]]
            self._low[node], self._high[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.leaves:
                axis = np.argmax(self._high[node] - self._low[node])
                mid = (stop - start) // 2
                order = np.argpartition(node_points[:, axis], mid)
                self._rows[start:stop] = self._rows[start:stop][order]
                self._axes[node], self._splits[node] = (
                    axis,
                    node_points[order[mid], axis],
                )
                self._starts[2 * node : 2 * node + 2] = start, start + mid
                self._stops[2 * node : 2 * node + 2] = start + mid, stop

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) pairs for each point's own leaf and every other leaf whose cell is within its radius.

        Cells are bounded by the split planes and cover the whole space. Pairs are ordered by point, own leaf first.
        """
        point_idx = np.arange(len(points))
        node = np.ones(len(points), int)
        axis_dists = np.zeros_like(points)
        for _ in range(self._depth):
            axis = self._axes[node]
            offset = points[point_idx, axis] - self._splits[node]
            near_child = 2 * node + (offset >= 0)
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(node)), axis] = offset**2
            visit_far = far_axis_dists.sum(axis=1) <= squared_radii[point_idx]
            point_idx = np.append(point_idx, point_idx[visit_far])
            node = np.append(near_child, near_child[visit_far] ^ 1)
            axis_dists = np.vstack([axis_dists, far_axis_dists[visit_far]])
        order = np.argsort(point_idx, kind="stable")
        return point_idx[order], node[order] - self.leaves

    def leaf_rows(self) -> list[np.ndarray]:
        return np.split(self._rows, self._starts[self.leaves + 1 :])

    def box_distances(self, targets: np.ndarray) -> np.ndarray:
        """Return the squared distance from each target to each leaf's bounding box."""
        low = self._low[self.leaves :]
        high = self._high[self.leaves :]
        return np.square(targets[:, None] - np.clip(targets[:, None], low, high)).sum(
            axis=2
        )


class ShellIterator:
    """Batched incremental neighbour search that visits each point once per target, in shells of increasing distance."""

    def __init__(self, tree: KdTree, points: np.ndarray, targets: np.ndarray):
        self._points = points
        self._targets = targets
        self._leaves = tree.leaf_rows()
        self._floors = np.nan_to_num(tree.box_distances(targets))
        self._waiting = [
            np.ones((len(targets), len(rows)), bool) for rows in self._leaves
        ]

    def floors(self) -> np.ndarray:
        """Return each target's lower bound on the squared distance to unvisited points, or infinity if none remain."""
        return self._floors.min(axis=1)

    def first_frontiers(self, count: int) -> np.ndarray:
        """Return each target's initial squared search radius, which covers `count` points of its nearest leaf."""
        nearest_leaf = self._floors.argmin(axis=1)
        squared_radii = np.zeros(len(self._targets))
        for leaf in np.unique(nearest_leaf):
            distances = squared_distance_lower_bounds(
                self._targets[nearest_leaf == leaf], self._points[self._leaves[leaf]]
            )
            squared_radii[nearest_leaf == leaf] = np.sort(distances)[:, :count].max(
                axis=1
            )
        return squared_radii

    def widen(
        self, squared_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (target indices, leaf rows, mask of pairs newly in range) for each leaf within a search radius."""
        for leaf, (rows, unvisited) in enumerate(zip(self._leaves, self._waiting)):
            target_idx = np.flatnonzero(
                (self._floors[:, leaf] <= squared_radii)
                & (self._floors[:, leaf] < np.inf)
            )
            if len(target_idx):
                distances = squared_distance_lower_bounds(
                    self._targets[target_idx], self._points[rows]
                )
                in_range = unvisited[target_idx] & (
                    distances <= squared_radii[target_idx, None]
                )
                unvisited[target_idx] ^= in_range
                self._floors[target_idx, leaf] = np.where(
                    unvisited[target_idx], distances, np.inf
                ).min(axis=1)
                has_new_points = in_range.any(axis=1)
                yield target_idx[has_new_points], rows, in_range[has_new_points]
