"""A forest of random-projection trees with vectorised search over batches of queries."""

from collections.abc import Iterator
from copy import copy

import numpy as np


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


class Forest:
    """Balanced trees that split each node at the median projection onto the line through two random points in it.

    Node n has children 2n and 2n + 1. ``leaves`` holds one row of vector indices per leaf of each tree. A few vectors
    are repeated within a tree as padding, so that all leaves have the same size.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, rng: np.random.Generator
    ):
        self.extent = np.abs(vectors).max()
        self.radius = np.linalg.norm(vectors / self.extent, axis=1).max()
        points = self._on_sphere(vectors)
        self.trees = trees
        self.width = 1 << ((len(points) - 1) // leaf_size).bit_length()
        self.normals = np.zeros((trees, self.width, points.shape[1]), np.float32)
        self.cuts = np.zeros((trees, self.width), np.float32)
        self.leaves = np.vstack(
            [self._grow(tree, points, rng) for tree in range(trees)]
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Scale and add a coordinate so that maximum inner product becomes minimum distance (Bachrach et al., 2014)."""
        scaled = (
            vectors
            / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), self.extent)
            / self.radius
        )
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        ).astype(np.float32)

    def _grow(
        self, tree: int, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        members = np.resize(
            np.arange(len(points), dtype=np.int32),
            (1, len(points) + -len(points) % self.width),
        )
        while (n_nodes := len(members)) < self.width:
            pivots = points[
                np.take_along_axis(
                    members, rng.integers(members.shape[1], size=(n_nodes, 2)), axis=1
                )
            ]
            jitter = rng.normal(0, 1e-4, (n_nodes, points.shape[1]))
            normals = _to_unit_vectors(pivots[:, 0] - pivots[:, 1] + jitter).astype(
                np.float32
            )
            proj = (points[members] @ normals[:, :, None])[:, :, 0]
            order = np.argsort(proj, axis=1, kind="stable")
            half = members.shape[1] // 2
            self.normals[tree, n_nodes : 2 * n_nodes] = normals
            self.cuts[tree, n_nodes : 2 * n_nodes] = np.take_along_axis(
                proj, order[:, half - 1 : half + 1], 1
            ).mean(1)
            members = np.take_along_axis(members, order, axis=1).reshape(
                2 * n_nodes, half
            )
        return members

    def top(self, trees: int, width: int) -> "Forest":
        """Return a forest of the first ``trees`` trees, truncated at the level that has ``width`` nodes."""
        out = copy(self)
        out.trees, out.width, out.leaves = (
            trees,
            width,
            self.leaves[: trees * self.width].reshape(trees * width, -1),
        )
        out.normals, out.cuts = self.normals[:trees, :width], self.cuts[:trees, :width]
        return out

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in each tree. The vectors need not be those used to build the forest."""
        points = self._on_sphere(vectors)
        nodes = np.ones((self.trees, len(vectors)), np.int64)
        for tree, node in enumerate(nodes):
            for _ in range(self.width.bit_length() - 1):
                node += node + (
                    np.einsum("ij,ij->i", self.normals[tree, node], points)
                    > self.cuts[tree, node]
                )
        return nodes.T + (np.arange(self.trees) - 1) * self.width

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Run a best-first search, yielding each query's lowest-cost unvisited leaf on every iteration.

        Each query has one priority queue across all trees. It pops the lowest-cost node and descends to a leaf,
        enqueuing each skipped branch at the current cost plus the squared distance to the splitting hyperplane.
        """
        points = np.pad(_to_unit_vectors(queries), ((0, 0), (0, 1))).astype(np.float32)
        query_idx = np.arange(len(points))
        stride = 2 * self.width
        queues = np.tile(
            np.arange(self.trees, dtype=np.int32) * stride + 1, (len(points), 1)
        )
        costs = np.zeros(queues.shape, np.float32)
        next_slot = np.full(len(points), self.trees)
        for _ in range(len(self.leaves)):
            if next_slot.max() + self.width.bit_length() > costs.shape[1]:
                padding = ((0, 0), (0, costs.shape[1] + self.width.bit_length()))
                queues = np.pad(queues, padding)
                costs = np.pad(costs, padding, constant_values=np.inf)
            best_slot = costs.argmin(axis=1)
            cost, (tree, node) = costs[query_idx, best_slot], np.divmod(
                queues[query_idx, best_slot], stride
            )
            costs[query_idx, best_slot] = np.inf
            while len(active := np.flatnonzero(node < self.width)):
                split_idx = tree[active], node[active]
                margin = (
                    np.einsum("ij,ij->i", self.normals[split_idx], points[active])
                    - self.cuts[split_idx]
                )
                node[active] = 2 * node[active] + (margin > 0)
                queues[active, next_slot[active]] = tree[active] * stride + (
                    node[active] ^ 1
                )
                costs[active, next_slot[active]] = cost[active] + margin**2
                next_slot[active] += 1
            yield tree * self.width + node - self.width
