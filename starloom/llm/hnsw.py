"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer holds a prefix of the node ids and is
stored as a single adjacency array, padded with -1. Inserts and searches are batched.
"""

from dataclasses import dataclass

import numpy as np

from starloom.llm.arrays import find_run_starts

POINTS_PER_BATCH = 128


@dataclass(frozen=True)
class Graph:
    """An HNSW graph of distinct vectors, with one adjacency array per layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, breadth: int) -> "Graph":
        """Build a graph from vectors given in random order. The bottom layer has twice the degree."""
        levels = (
            np.random.default_rng(0)
            .exponential(1 / np.log(degree), len(vectors))
            .astype(int)
        )
        sizes = [np.count_nonzero(levels >= level) for level in range(levels.max() + 1)]
        max_degrees = [2 * degree] + [degree] * (len(sizes) - 1)
        graph = cls(
            vectors,
            [
                np.full(shape, -1, np.int32)
                for shape in zip(sizes, max_degrees, strict=True)
            ],
        )
        start = 1
        while start < len(vectors):
            end = min(len(vectors), start + min(POINTS_PER_BATCH, start // 4 + 1))
            graph._insert(np.arange(start, end), degree, breadth)
            start = end
        return graph

    def search(self, points: np.ndarray, breadth: int) -> np.ndarray:
        """Return `breadth` approximate neighbours per point, nearest first and padded with -1."""
        entry_points = np.zeros((len(points), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self._search_layer(layer, points, entry_points, 1)
        return self._search_layer(self.layers[0], points, entry_points, breadth)[0]

    def _insert(self, nodes: np.ndarray, degree: int, breadth: int) -> None:
        points = self.vectors[nodes]
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            nearest, distances = self._search_layer(
                layer, points, entry_points, breadth if len(layer_nodes) else 1
            )
            entry_points = nearest[:, :1]
            if len(layer_nodes):
                # Nodes in the same batch are not yet reachable, so add them as candidates.
                peers = np.where(layer_nodes[:, None] > layer_nodes, layer_nodes, -1)
                candidates, distances = _select_nearest(
                    np.hstack([nearest[: len(layer_nodes)], peers]),
                    np.hstack(
                        [
                            distances[: len(layer_nodes)],
                            self._distances(points[: len(layer_nodes)], peers),
                        ]
                    ),
                    breadth,
                )
                neighbours = self._diverse(candidates, distances, degree)
                layer[layer_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, layer_nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges and prune neighbour lists that exceed the maximum degree."""
        sources = nodes[np.nonzero(neighbours >= 0)[0]]
        targets = neighbours[neighbours >= 0]
        order = np.argsort(targets, kind="stable")
        run_starts = find_run_starts(targets[order])
        targets = targets[order][run_starts]
        counts = np.diff(run_starts, append=len(order))
        reverse_edges = np.full((len(targets), counts.max()), -1)
        reverse_edges[np.arange(reverse_edges.shape[1]) < counts[:, None]] = sources[
            order
        ]
        adjacency = -np.sort(-np.hstack([layer[targets], reverse_edges]))
        max_degree = layer.shape[1]
        layer[targets] = adjacency[:, :max_degree]
        overflow_rows = np.flatnonzero(adjacency[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), POINTS_PER_BATCH):
            batch = overflow_rows[start : start + POINTS_PER_BATCH]
            distances = self._distances(self.vectors[targets[batch]], adjacency[batch])
            layer[targets[batch]] = self._diverse(
                *_select_nearest(adjacency[batch], distances, adjacency.shape[1]),
                max_degree
            )

    def _diverse(
        self, candidates: np.ndarray, distances: np.ndarray, k: int
    ) -> np.ndarray:
        """Select up to `k` neighbours, preferring those nearer the point than any selected one."""
        vectors = self.vectors[candidates] - self.vectors[candidates[:, :1]]
        dot_products = vectors @ vectors.transpose(0, 2, 1)
        sq_norms = np.einsum("pii->pi", dot_products)
        dominates = (
            sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * dot_products
            < distances[:, None, :]
        )
        is_pruned = candidates < 0
        for i in range(candidates.shape[1] - 1):
            remaining = slice(i + 1, None)
            is_pruned[:, remaining] |= (
                dominates[:, i, remaining] & ~is_pruned[:, i, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, kind="stable")[:, :k], 1
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        points: np.ndarray,
        entry_points: np.ndarray,
        breadth: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search per point, expanding the nearest open candidate until none remain."""
        nodes = np.full((len(points), breadth), -1, np.int32)
        distances = np.full(nodes.shape, np.inf)
        is_open = np.zeros(nodes.shape, bool)
        nodes[:, :1], is_open[:, 0] = entry_points, True
        distances[:, :1] = self._distances(points, entry_points)
        active = np.arange(len(points))
        # The padding value -1 indexes the extra last column, which is marked as visited.
        visited = np.zeros((len(points), len(layer) + 1), bool)
        visited[:, -1] = visited[active, entry_points[:, 0]] = True
        while len(active):
            nearest_open = is_open[active].argmax(axis=1)
            is_open[active, nearest_open] = False
            neighbours = layer[nodes[active, nearest_open]]
            unvisited = np.where(visited[active[:, None], neighbours], -1, neighbours)
            visited[active[:, None], neighbours] = True
            merged = np.hstack(
                [distances[active], self._distances(points[active], unvisited)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argsort(merged, kind="stable")[:, :breadth],
            )
            distances[active] = merged[top_k]
            nodes[active] = np.hstack([nodes[active], unvisited])[top_k]
            is_open[active] = np.hstack([is_open[active], unvisited >= 0])[top_k]
            active = active[is_open[active].any(axis=1)]
        return nodes, distances

    def _distances(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each point to its row of nodes, or infinity for padding."""
        distances = np.full(nodes.shape, np.inf)
        is_valid = nodes >= 0
        differences = self.vectors.take(nodes[is_valid], axis=0)
        differences -= np.repeat(points, is_valid.sum(axis=1), axis=0)
        distances[is_valid] = np.einsum("ij,ij->i", differences, differences)
        return distances


def _select_nearest(
    nodes: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)
