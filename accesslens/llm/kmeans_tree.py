"""Hierarchical k-means tree over unit vectors, with best-bin-first search (Muja and Lowe, 2009)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


@dataclass
class KMeansTree:
    """K-means tree rooted at node 0.

    `centres` maps each internal node to the centroids of its children, which have consecutive IDs.
    """

    centres: dict[int, np.ndarray]
    first_child: dict[int, int]

    @classmethod
    def fit(
        cls, points: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> "KMeansTree":
        """Split nodes until each leaf has at most `leaf_size` points, or only identical points."""
        rng = np.random.default_rng(seed)
        tree, n_nodes, stack = cls({}, {}), 1, [(0, points)]
        while stack:
            node, node_points = stack.pop()
            n_clusters = min(branching, math.ceil(len(node_points) / leaf_size))
            if (
                n_clusters < 2
                or len(centres := _fit_k_means(node_points, n_clusters, rng)) < 2
            ):
                continue
            tree.centres[node], tree.first_child[node] = centres, n_nodes
            labels = _squared_distances(node_points, centres).argmin(axis=1)
            stack += [
                (n_nodes + child, node_points[labels == child])
                for child in range(len(centres))
            ]
            n_nodes += len(centres)
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self.centres:
                labels = _squared_distances(points[indices], self.centres[node]).argmin(
                    axis=1
                )
                offset = self.first_child[node]
                stack += [
                    (offset + child, indices[labels == child])
                    for child in np.unique(labels)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, queuing unexplored branches on each descent."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.centres:
                distances = _squared_distances(point, self.centres[node]).tolist()
                children = enumerate(distances, self.first_child[node])
                (_, node), *siblings = sorted(
                    (distance, child) for child, distance in children
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distances from unit vectors to centres."""
    return 1 - 2 * points @ centres.T + (centres**2).sum(axis=1)


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to `n_clusters` centres with Lloyd's algorithm, dropping empty clusters."""
    unique_points = np.unique(points, axis=0)
    centres = unique_points[rng.permutation(len(unique_points))[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres[np.unique(_squared_distances(points, centres).argmin(axis=1))]
