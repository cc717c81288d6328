"""MinHash signatures over word shingles, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures store one byte per min-hash value.
"""

from fractions import Fraction
from hashlib import sha256
from itertools import accumulate
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from gridharvest.llm.arrays import HASH_MULTIPLIER, distinct, flatten_binary_array

# Use the largest band size within these limits, because larger bands produce fewer false positives.
MAX_BAND_HASHES, MAX_BANDS = 7, 64
# Number of hashes compared in each round of the sequential test.
HASHES_PER_BATCH = 32
_SHINGLE_BATCH_SIZE = 512


class MinHash:
    """Finds texts whose shingle sets (`words` words per shingle) have a Jaccard similarity of at least `threshold`.

    The false negative probability is at most `miss`, split equally between LSH banding and the sequential test.
    """

    def __init__(self, threshold: float = 0.8, words: int = 5, miss: float = 1e-6):
        if not (0.3 <= threshold <= 1 and words >= 1 and 0 < miss < 1):
            raise ValueError(
                "Expected a threshold from 0.3 to 1, at least one word, and a probability of a miss."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.words = words
        # Account for random collisions between one-byte hashes.
        match_prob = min(threshold + (1 - threshold) / 256, 0.99)
        n_bands_by_size = {
            size: ceil(log(miss / 2) / log(1 - match_prob**size))
            for size in range(1, MAX_BAND_HASHES + 1)
        }
        self.band_hashes = max(
            (size for size, count in n_bands_by_size.items() if count <= MAX_BANDS),
            default=1,
        )
        self.bands = n_bands_by_size[self.band_hashes]
        self.hashes = self.bands * self.band_hashes
        batch_ends = [
            min(start + HASHES_PER_BATCH, self.hashes)
            for start in range(0, self.hashes, HASHES_PER_BATCH)
        ]
        # The pruning probability for a pair at the threshold is at most 1 / (1 - match_prob) times the posterior.
        epsilon = miss / 2 / len(batch_ends) * (1 - match_prob)
        self.fewest_matches = [
            _min_required_matches(n_hashes, match_prob, epsilon)
            for n_hashes in batch_ends
        ]
        seeds = np.array(
            [xxh3_64_intdigest(b"", seed) for seed in range(self.hashes)], np.uint64
        )
        self._multipliers = seeds.astype(np.uint32) | 1

    @staticmethod
    def words_of(text: bytes) -> list[bytes]:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        return text.lower().split()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of a text. A non-blank text shorter than the shingle size yields one shingle."""
        words = self.words_of(text)
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return a 64-bit hash of each distinct shingle."""
        hashes = word_hashes = np.fromiter(
            map(xxh3_64_intdigest, words), np.uint64, len(words)
        )
        for offset in range(1, min(self.words, len(words))):
            hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        return distinct(hashes)

    def sketch(self, text: bytes) -> tuple[int, bytes, bytes]:
        """Return a text's distinct shingle count, the SHA-256 digest of its words, and its MinHash signature."""
        words = self.words_of(text)
        hashes = self.shingle_hashes(words)
        values = (hashes >> 32).astype(np.uint32)
        min_hashes = np.full(self.hashes, 0xFFFFFFFF, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None] * values[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (
            len(hashes),
            sha256(b" ".join(words)).digest(),
            (min_hashes * HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes(),
        )

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Convert an Arrow binary array of signatures to a byte matrix with one row per signature."""
        return flatten_binary_array(signatures)[0].reshape(-1, self.hashes)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one integer key per LSH band for each signature."""
        return signatures.reshape(-1, self.bands, self.band_hashes) @ (
            256 ** np.arange(self.band_hashes)
        )

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare signature pairs in batches of hashes and return the indices of those that may reach the threshold."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_index, min_matches in enumerate(self.fewest_matches):
            batch = slice(
                batch_index * HASHES_PER_BATCH, (batch_index + 1) * HASHES_PER_BATCH
            )
            matches += np.count_nonzero(
                left[candidates, batch] == right[candidates, batch], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates

    def similar(self, total_size: int, diff_size: int) -> bool:
        """Check the Jaccard threshold exactly, given two sets' summed sizes and their symmetric difference size."""
        return self.threshold.denominator * (
            total_size - diff_size
        ) >= self.threshold.numerator * (total_size + diff_size)


def _min_required_matches(n_hashes: int, match_prob: float, epsilon: float) -> int:
    """Return the minimum match count for which the posterior P(match rate >= `match_prob`) is at least `epsilon`.

    Under a uniform prior the posterior is a beta distribution, whose upper tail is a binomial sum.
    """
    n_trials = n_hashes + 1
    tail_probs = accumulate(
        comb(n_trials, k) * match_prob**k * (1 - match_prob) ** (n_trials - k)
        for k in range(n_trials)
    )
    return sum(tail_prob < epsilon for tail_prob in tail_probs)
