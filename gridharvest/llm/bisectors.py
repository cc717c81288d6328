"""Nearest-centroid search over integer vectors, using a tournament of sign tests against bisecting hyperplanes.

A vector x is closer to b than to a if and only if 2(b - a).x > b.b - a.a. Both the normal and the threshold are
integers, so the tests have no rounding error.
"""

import numpy as np

# The pairwise normals take 4 * k^2 * dimensions bytes in each task.
MAX_NORMAL_BYTES = 1 << 28
# Vector components per block, small enough that a block stays in the CPU cache for all of its tests.
_BLOCK_TERMS = 1 << 15


def validate_normals_size(k: int, dimensions: int) -> None:
    """Raise ValueError if `k` or `dimensions` is not positive, or the normals would exceed the per-task memory limit."""
    if k < 1 or dimensions < 1 or 4 * k * k * dimensions > MAX_NORMAL_BYTES:
        raise ValueError(
            f"Can't keep the bisectors of {k} centroids with {dimensions} components."
        )


class BisectorTournament:
    """Finds the nearest centroid in k - 1 tests: centroid 0 against 1, the winner against 2, and so on. Ties keep the lower index."""

    def __init__(self, centroids: np.ndarray):
        validate_normals_size(*centroids.shape)
        # With components up to this magnitude, no product, threshold or distance overflows int64.
        self._safe_size = int((2**60 / centroids.shape[1]) ** 0.5)
        self._centroids = self.exact(centroids)
        squared_norms = (self._centroids * self._centroids).sum(axis=1)
        # Precompute the hyperplane between each centroid and every lower-indexed one.
        self._normals = [
            2 * (centroid - self._centroids[:index])
            for index, centroid in enumerate(self._centroids)
        ]
        self._thresholds = [
            squared_norm - squared_norms[:index]
            for index, squared_norm in enumerate(squared_norms)
        ]

    def exact(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors unchanged if their arithmetic can't overflow, otherwise cast to arbitrary-precision Python ints."""
        in_safe_range = (
            -self._safe_size <= vectors.min(initial=0)
            and vectors.max(initial=0) <= self._safe_size
        )
        return vectors if in_safe_range else vectors.astype(object)

    def winners(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centroid, breaking ties by lowest index."""
        blocks = np.array_split(vectors, vectors.size // _BLOCK_TERMS + 1)
        return np.concatenate([self._play(self.exact(block)) for block in blocks])

    def distances(self, vectors: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each row to its assigned centroid."""
        residuals = self.exact(vectors) - self._centroids[assignments]
        return (residuals * residuals).sum(axis=1)

    def _play(self, vectors: np.ndarray) -> np.ndarray:
        nearest = np.zeros(len(vectors), np.int32)
        for candidate in range(1, len(self._centroids)):
            dot_products = np.einsum(
                "ij,ij->i", vectors, self._normals[candidate].take(nearest, axis=0)
            )
            nearest[dot_products > self._thresholds[candidate].take(nearest)] = (
                candidate
            )
        return nearest
