"""Balanced centroids and their neighbour graph: the part of an IVF index shared by every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from primaledger.llm.vector_search import iter_row_batches

_SPLIT_STEPS = 8
_NEAR_EDGES = 24
_BEAM_WIDTH = 32


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with nearest-neighbour `edges`, plus a few long-range edges for connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, clusters: int, seed: int) -> "CentroidGraph":
        rng = np.random.default_rng(seed)
        centroids = np.array(list(_balanced_centroids(points, clusters, rng)))
        near_edges = [
            _nearest_indices(squared_distances(batch, centroids), _NEAR_EDGES + 1)
            for batch in iter_row_batches(centroids)
        ]
        strides = 4 ** np.arange((clusters.bit_length() + 1) // 2)
        far_edges = (np.arange(clusters)[:, None] + strides) % clusters
        return cls(
            centroids, np.hstack([np.vstack(near_edges), far_edges]).astype(np.int32)
        )

    def closures(self, points: np.ndarray, ratio: float, replicas: int) -> np.ndarray:
        """Assign each point to up to `replicas` centroids, nearest first, with -1 in unused slots.

        Candidates are the centroids at most `ratio` times as far as the nearest. A candidate is
        pruned if its distance to an already selected centroid is less than half its distance to
        the point, since a query that probes one will usually probe the other.
        """
        distances = squared_distances(points, self.centroids)
        nearest = _nearest_indices(distances, replicas)
        distances = np.take_along_axis(distances, nearest, axis=1)
        selected = distances <= ratio**2 * distances[:, :1]
        candidates = self.centroids[nearest]
        for i in range(1, nearest.shape[1]):
            pairwise = ((candidates[:, :i] - candidates[:, i, None]) ** 2).sum(axis=2)
            selected[:, i] &= ~(
                selected[:, :i] & (4 * pairwise < distances[:, i, None])
            ).any(1)
        return np.where(selected, nearest, -1)

    def search(self, query: np.ndarray, ratio: float, at_least: int) -> np.ndarray:
        """Return the indices of centroids at most `ratio` times as far as the nearest.

        Falls back to the nearest `at_least` centroids if too few qualify. The beam search expands
        every centroid that currently qualifies or is within the beam.
        """
        distances = np.full(len(self.centroids), np.inf, np.float32)
        is_expanded = np.zeros(len(self.centroids), bool)
        is_reached = np.zeros(len(self.centroids), bool)
        seen = frontier = np.arange(
            0, len(self.centroids), len(self.centroids) // _BEAM_WIDTH + 1
        )
        while len(frontier):
            distances[frontier] = ((self.centroids[frontier] - query) ** 2).sum(axis=1)
            seen = seen[np.argsort(distances[seen], kind="stable")]
            num_in_range = np.searchsorted(
                distances[seen], ratio**2 * distances[seen[0]], side="right"
            )
            num_results = max(num_in_range, at_least)
            beam = seen[: max(num_results, _BEAM_WIDTH)]
            is_reached[self.edges[beam[~is_expanded[beam]]]] = True
            reached = np.flatnonzero(is_reached)
            is_expanded[beam] = True
            frontier = reached[np.isinf(distances[reached])]
            seen = np.concatenate([seen, frontier])
        return seen[:num_results]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def _nearest_indices(distances: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` smallest distances in each row, nearest first."""
    k = min(k, distances.shape[1])
    top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
    order = np.lexsort((top_k, np.take_along_axis(distances, top_k, axis=1)))
    return np.take_along_axis(top_k, order, axis=1)


def _balanced_centroids(
    points: np.ndarray, clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield centroids from bisecting k-means, splitting so that cluster sizes stay balanced."""
    if clusters == 1:
        yield points.mean(axis=0)
        return
    left_clusters = clusters // 2
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_STEPS):
        sorted_points = points[np.argsort(points @ direction, kind="stable")]
        left, right = np.split(sorted_points, [len(points) * left_clusters // clusters])
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _balanced_centroids(left, left_clusters, rng)
    yield from _balanced_centroids(right, clusters - left_clusters, rng)
