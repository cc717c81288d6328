"""Block-max top-k search over one shard of vectors, using exact arithmetic."""

from math import ceil, prod

import numpy as np

BLOCK_ROWS = 8
LEAST_SCORE = np.iinfo(np.int64).min
GREATEST_SCORE = np.iinfo(np.int64).max


class BlockMaxIndex:
    """Stores vectors in blocks of consecutive rows, with each term's minimum and maximum weight per block."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        row_indices = np.arange(ceil(len(ids) / block_rows) * block_rows).reshape(
            -1, block_rows
        )
        self._filled = row_indices < len(ids)
        self._ids = ids.take(row_indices, mode="clip")
        self._forward = vectors.take(row_indices, axis=0, mode="clip")
        self._least, self._greatest = self._forward.min(axis=1), self._forward.max(
            axis=1
        )

    def search(
        self, query: np.ndarray, k: int, own_id: int, best: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the updated top-k and the number of blocks scored. `best` is the current top-k: a row of IDs and a row of descending scores."""
        bounds = score_upper_bounds(self._least, self._greatest, query)
        (ids, scores), batch_size, n_scored = best, k, 0
        kth_score = scores[-1] if len(scores) == k else LEAST_SCORE
        pending = np.flatnonzero(bounds >= kth_score)
        pending = pending[np.argsort(~bounds[pending])]
        # A block whose bound equals the k-th score may still win the tie-break. The batch size doubles to reduce call overhead.
        while len(
            blocks := pending[:batch_size][bounds[pending[:batch_size]] >= kth_score]
        ):
            n_scored += len(blocks)
            block_scores = _clip_to_int64(np.tensordot(self._forward[blocks], query, 1))
            is_candidate = (
                (block_scores >= kth_score)
                & self._filled[blocks]
                & (self._ids[blocks] != own_id)
            )
            ids = np.append(ids, self._ids[blocks][is_candidate])
            scores = np.append(scores, block_scores[is_candidate])
            top_k = np.lexsort((ids, ~scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            kth_score = scores[-1] if len(top_k) == k else kth_score
        return np.stack([ids, scores]), n_scored


def score_upper_bounds(
    min_weights: np.ndarray, max_weights: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the query's score for each row of min/max weights, by summing each term's maximum contribution."""
    return _clip_to_int64(
        max_weights @ np.maximum(query, 0) + min_weights @ np.minimum(query, 0)
    )


def cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Truncate the matrices to their common terms and cast to the fastest dtype that keeps products with the last matrix exact."""
    n_terms = min(matrix.shape[1] for matrix in matrices)
    *magnitudes, query_magnitude = (
        np.abs(matrix, dtype=float).max(initial=1) for matrix in matrices
    )
    max_abs_score = prod([n_terms, max(magnitudes), query_magnitude])
    dtype = (
        np.float32
        if max_abs_score < 2**24
        else np.float64 if max_abs_score < 2**53 else object
    )
    return [matrix[:, :n_terms].astype(dtype) for matrix in matrices]


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(LEAST_SCORE, GREATEST_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)
