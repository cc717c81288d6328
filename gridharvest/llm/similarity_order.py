"""Order vectors so that similar ones are adjacent, by recursive bisection along the first principal component."""

import numpy as np

_POWER_ITERATIONS = 4
# A median split can cut through a cluster, so allow any split that leaves about this fraction or more on each side.
_MARGIN = 1 / 8


def order_by_similarity(vectors: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Return row indices in similarity order, bisecting until each leaf has at most `leaf_rows` rows."""
    vectors, leaves, stack = vectors.astype(float), [], [np.arange(len(vectors))]
    while stack:
        if len(rows := stack.pop()) <= leaf_rows:
            leaves.append(rows)
        else:
            _, _, left, right = _find_split_plane(vectors[rows])
            stack += [rows[right], rows[left]]
    return np.concatenate(leaves)


class BisectionTree:
    """A binary space partitioning tree, built from a sample, that maps any vector to a position in the sample order."""

    def __init__(self, sample: np.ndarray, leaf_rows: int = 16):
        self._size, self._sides = len(sample), None
        if len(sample) > leaf_rows:
            self._normal, self._threshold, left, right = _find_split_plane(
                sample.astype(float)
            )
            self._sides = BisectionTree(sample[left], leaf_rows), BisectionTree(
                sample[right], leaf_rows
            )

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf offset: the number of sample rows that precede its leaf."""
        offsets = np.zeros(len(vectors), np.int64)
        if self._sides and len(vectors):
            (left, right), n_dims = self._sides, min(
                len(self._normal), vectors.shape[1]
            )
            above = vectors[:, :n_dims] @ self._normal[:n_dims] > self._threshold
            offsets[~above], offsets[above] = left.leaves(
                vectors[~above]
            ), left._size + right.leaves(vectors[above])
        return offsets


def _find_split_plane(
    vectors: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Return the normal and threshold of the best splitting hyperplane, and the row indices below and above it."""
    centred = vectors - vectors.mean(axis=0)
    size = len(vectors)
    normal = centred[0]
    for _ in range(_POWER_ITERATIONS):
        normal = centred @ normal @ centred
        normal /= np.abs(normal).max() or 1
    order = np.argsort(projections := centred @ normal)
    splits = np.arange(max(int(size * _MARGIN), 1), size - int(size * _MARGIN))
    n_left = splits[
        np.argmax(
            (np.cumsum(projections[order])[splits - 1] ** 2 - 1e-9)
            / (splits * (size - splits))
        )
    ]
    return (
        normal,
        vectors[order[n_left - 1 : n_left + 1]].mean(axis=0) @ normal,
        order[:n_left],
        order[n_left:],
    )
