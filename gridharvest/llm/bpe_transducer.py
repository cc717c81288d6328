"""Byte-pair encoding as a lazily determinised finite-state transducer from bytes to token ids.

A token sequence is the encoding of its bytes if and only if every adjacent pair, encoded in isolation, merges
into those same two tokens. A nondeterministic transducer can therefore guess token boundaries and validate each
candidate against the previous token. A deterministic state represents all remaining candidates: it holds the
pending bytes and, for each of their prefixes, the last token of that prefix's encoding. Tokens are emitted as soon
as all candidates agree on them. The required lookahead is bounded by the vocabulary (Berglund and
van der Merwe, 2023), regardless of input length.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

# Number of transitions cached before the cache is reset. Together with their states they use about 160 MB.
CACHE_SIZE = 1 << 19

_SINGLE_BYTES = [bytes([value]) for value in range(256)]
_MAX_CACHE_KEY_LENGTH = 128
_END_SYMBOL = 256
_ALPHABET_SIZE = _END_SYMBOL + 1


class BoundedCache(dict):
    """Memoizing dict that computes missing values and is cleared at `max_size` entries. Long keys are not cached."""

    def __init__(self, compute: Callable, max_size: int):
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: bytes):
        if len(self) >= self._limit:
            self.clear()
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class BpeTransducer:
    """Encodes pre-tokenized pieces using a rank table, which must cover all 256 bytes. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = CACHE_SIZE):
        if not ranks.keys() >= set(_SINGLE_BYTES):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks, self._remembered = ranks, remembered
        self._beginnings = {
            token[:size] for token in ranks for size in range(len(token))
        }
        # A bound method would create a reference cycle, keeping all states alive well into the worker's next job.
        self._first_size = BoundedCache(partial(_apply_merges, ranks), remembered // 3)
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return a piece's token ids as little-endian 32-bit integers. A piece in the vocabulary is never split."""
        if piece in self._ranks:
            return self._id(piece)
        transitions, state, output = self._moves, 0, []
        for symbol in (*piece, _END_SYMBOL):
            try:
                state, emitted = transitions[state + symbol]
            except KeyError:
                state, emitted = self._determinise(state, symbol)
                transitions = self._moves
            output.append(emitted)
        return b"".join(output)

    @property
    def lookahead(self) -> int:
        """Maximum number of pending bytes in any state built so far."""
        return max(len(pending) for pending, _ in self._states)

    def _forget(self) -> None:
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", ())]
        self._numbers = {b"": 0}
        self._moves: dict[int, tuple[int, bytes]] = {}

    def _id(self, token: bytes) -> bytes:
        return self._ranks[token].to_bytes(4, "little")

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute a missing transition. `sizes[i]` is the size of the last token of the first i + 1 pending bytes."""
        pending, sizes = self._states[state // _ALPHABET_SIZE]
        if symbol == _END_SYMBOL:
            boundary = len(pending)
        else:
            pending += _SINGLE_BYTES[symbol]
            sizes += (self._last_size(pending, sizes),)
            boundary = self._agreed(pending, sizes)
        emitted, stop = b"", boundary
        while stop:
            emitted = self._id(pending[stop - sizes[stop - 1] : stop]) + emitted
            stop = stop - sizes[stop - 1]
        transitions = self._moves
        if len(transitions) >= self._remembered:
            self._forget()
        transition = transitions[state + symbol] = (
            self._number(pending[boundary:], sizes[boundary:]),
            emitted,
        )
        return transition

    def _number(self, pending: bytes, sizes: tuple[int, ...]) -> int:
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) * _ALPHABET_SIZE
            self._states.append((pending, sizes))
        return self._numbers[pending]

    def _last_size(self, pending: bytes, sizes: tuple[int, ...]) -> int:
        """Return the size of the only suffix token of `pending` that can follow the encoding of the preceding bytes."""
        for start in range(len(pending) - 1):
            if pending[start:] in self._ranks:
                prev_size = sizes[start - 1] if start else 0
                if self._first_size[pending[start - prev_size :]] == (
                    prev_size or len(pending)
                ):
                    return len(pending) - start
        return 1

    def _agreed(self, pending: bytes, sizes: tuple[int, ...]) -> int:
        """Return the last token boundary shared by the encodings that precede every possible incomplete token."""
        boundaries = {
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._beginnings
        }
        while len(boundaries) > 1:
            boundaries.remove(last := max(boundaries))
            boundaries.add(last - sizes[last - 1])
        return boundaries.pop()


def _apply_merges(ranks: dict[bytes, int], joined: bytes) -> int:
    """Run BPE on the bytes of one or two tokens. Return the first part's size, or 0 if more than two parts remain."""
    parts = [_SINGLE_BYTES[value] for value in joined]
    get_rank = ranks.get
    no_merge = float("inf")
    while pair_ranks := [
        get_rank(left + right, no_merge) for left, right in pairwise(parts)
    ]:
        if (min_rank := min(pair_ranks)) is no_merge:
            break
        index = pair_ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
    return len(parts[0]) if len(parts) <= 2 else 0
