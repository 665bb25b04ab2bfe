"""K-d tree (Bentley, 1975) for the nearest-neighbour join. Each node is visited once per batch of queries."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np

# Keeps floating-point error from pruning a bounding box that contains a point exactly at the search radius.
_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 512


class KdTree:
    """K-d tree that splits nodes larger than ``max_leaf_size``, provided each child gets ``least`` points or more.

    Nodes are numbered from 0 (the root), and each has a bounding box around all the points in its subtree.
    """

    def __init__(
        self,
        points: np.ndarray,
        limits: Sequence[float],
        max_leaf_size: int,
        least: int,
    ):
        self.limits = np.asarray(limits, float)
        self._points = points
        self._splits: dict[int, tuple[int, float, int]] = {}
        self._members: dict[int, np.ndarray] = {}
        stack = [(0, np.arange(len(points)))]
        self._size = 1
        while stack:
            node, members = stack.pop()
            if split := len(members) > max_leaf_size and self._best_split(
                points[members], least
            ):
                left_mask = points[members, split[0]] <= split[1]
                self._splits[node] = (*split, self._size)
                stack += [
                    (self._size, members[left_mask]),
                    (self._size + 1, members[~left_mask]),
                ]
                self._size += 2
            else:
                self._members[node] = members
        points_by_leaf = {
            leaf: points[members]
            for leaf, members in self._members.items()
            if len(members)
        }
        self.set_boxes(
            {
                leaf: (leaf_points.min(axis=0), leaf_points.max(axis=0))
                for leaf, leaf_points in points_by_leaf.items()
            }
        )

    def set_boxes(
        self, leaf_bounds: Mapping[int, tuple[Sequence[float], Sequence[float]]]
    ) -> None:
        """Set the leaves' lower and upper bounds and propagate them upward, e.g. for a tree built from a sample."""
        self._low = np.full((self._size, len(self.limits)), np.inf)
        self._high = -self._low
        for leaf, (low, high) in leaf_bounds.items():
            self._low[leaf], self._high[leaf] = low, high
        for node, (*_, left) in reversed(self._splits.items()):
            self._low[node], self._high[node] = self._low[left : left + 2].min(
                0
            ), self._high[left : left + 2].max(0)

    def leaves_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that each query point falls in."""
        leaves = np.zeros(len(queries), int)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            if node not in self._splits:
                leaves[rows] = node
            elif len(rows):
                axis, threshold, left = self._splits[node]
                left_mask = queries[rows, axis] <= threshold
                stack += [(left, rows[left_mask]), (left + 1, rows[~left_mask])]
        return leaves

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of queries whose radius reaches its box. Radii may shrink during iteration."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            axis_distances = np.maximum(
                self._low[node] - queries[rows], queries[rows] - self._high[node]
            )
            rows = rows[
                axis_distances.clip(0, self.limits).sum(axis=1)
                <= radii[rows] + _TOLERANCE
            ]
            if len(rows) and node in self._splits:
                stack += [(self._splits[node][2] + offset, rows) for offset in (0, 1)]
            elif len(rows):
                yield node, rows

    def nearest(self, queries: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's ``count`` nearest neighbours, closest first.

        Distances are padded with infinity if there are too few points.
        """
        distances = np.full((len(queries), count), np.inf)
        indices = np.zeros((len(queries), count), int)

        def search_leaf(leaf: int, query_rows: np.ndarray) -> None:
            members = self._members[leaf]
            for rows in np.split(
                query_rows, range(_QUERY_BATCH_SIZE, len(query_rows), _QUERY_BATCH_SIZE)
            ):
                new_distances = self._distances(queries[rows], self._points[members])
                has_closer = (new_distances < distances[rows, -1:]).any(axis=1)
                rows = rows[has_closer]
                new_distances = new_distances[has_closer]
                merged_distances = np.hstack([distances[rows], new_distances])
                merged_indices = np.hstack(
                    [indices[rows], np.broadcast_to(members, new_distances.shape)]
                )
                top_k = np.argsort(merged_distances, axis=1, kind="stable")[:, :count]
                distances[rows], indices[rows] = np.take_along_axis(
                    merged_distances, top_k, 1
                ), np.take_along_axis(merged_indices, top_k, 1)

        query_leaves = self.leaves_of(queries)
        leaves, query_counts = np.unique(query_leaves, return_counts=True)
        for leaf, rows in zip(
            leaves,
            np.split(np.argsort(query_leaves), np.cumsum(query_counts)),
            strict=False,
        ):
            search_leaf(leaf, rows)
        for leaf, rows in self.leaves_within(queries, distances[:, -1]):
            search_leaf(leaf, rows[query_leaves[rows] != leaf])
        return distances, indices

    def _distances(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute pairwise query-to-point distances. Summing one axis at a time keeps the arrays in the CPU cache."""
        total, axis_distances = np.zeros((2, len(queries), len(points)))
        for query_coords, point_coords, limit in zip(
            queries.T, points.T.copy(), self.limits, strict=True
        ):
            np.abs(
                np.subtract.outer(query_coords, point_coords, out=axis_distances),
                out=axis_distances,
            )
            total += axis_distances.clip(0, limit, out=axis_distances)
        return total

    def _best_split(self, points: np.ndarray, least: int) -> tuple[int, float] | None:
        """Return the splittable axis with the largest spread and the inclusive threshold of its most balanced split."""
        spreads = np.minimum(
            np.abs(points - np.median(points, axis=0)), self.limits
        ).mean(axis=0)
        for axis in np.argsort(-spreads):
            values = np.sort(points[:, axis])
            left_sizes = np.flatnonzero(np.diff(values)) + 1
            if len(
                left_sizes := left_sizes[
                    (left_sizes >= least) & (left_sizes <= len(values) - least)
                ]
            ):
                return (
                    axis,
                    values[
                        left_sizes[np.abs(2 * left_sizes - len(values)).argmin()] - 1
                    ],
                )
        return None
