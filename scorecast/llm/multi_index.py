"""Product quantizer and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12


@dataclass(frozen=True)
class Quantizer:
    """Centroids for each half of a unit vector. A cell is a pair of centroids, numbered in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Quantizer":
        """Run k-means on each half of the L2-normalized sample vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *[
                _fit_k_means(half, min(num_centroids, len(sample)), rng)
                for half in _split_subvectors(sample)
            ]
        )

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared distances, shaped (vectors, centroids), for each half of the normalized vectors."""
        first_half, second_half = _split_subvectors(vectors)
        return _squared_distances(first_half, self.first), _squared_distances(
            second_half, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest cell."""
        first_dists, second_dists = self.distances(vectors)
        return (
            first_dists.argmin(axis=1) * len(self.second) + second_dists.argmin(axis=1)
        ).astype(np.int32)


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells by ascending sum of the two subvector distances. The heap holds only the search frontier."""
    rows = np.argsort(first_dists, kind="stable").tolist()
    columns = np.argsort(second_dists, kind="stable").tolist()
    first_sorted = first_dists[rows].tolist()
    second_sorted = second_dists[columns].tolist()
    frontier = [(first_sorted[0] + second_sorted[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * len(columns) + columns[column]
        if column + 1 < len(columns):
            heapq.heappush(
                frontier,
                (first_sorted[row] + second_sorted[column + 1], row, column + 1),
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(
                frontier, (first_sorted[row + 1] + second_sorted[0], row + 1, 0)
            )


def select_cells_to_probe(
    first_dists: np.ndarray,
    second_dists: np.ndarray,
    cell_sizes: list[int],
    num_candidates: int,
) -> np.ndarray:
    """Return the nearest non-empty cells that together hold at least ``num_candidates`` entries, sorted by id."""
    selected_cells = []
    for cell in cells_by_distance(first_dists, second_dists):
        if cell_sizes[cell]:
            selected_cells.append(cell)
            num_candidates -= cell_sizes[cell]
            if num_candidates <= 0:
                break
    return np.sort(np.array(selected_cells, np.int32))


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors / l2_norms(vectors)[:, None], 2, axis=1)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        l2_norms(points)[:, None] ** 2
        - 2 * points @ centroids.T
        + l2_norms(centroids) ** 2
    )


def _fit_k_means(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_centroids, replace=False)]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=num_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
