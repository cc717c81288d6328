"""Incremental UTF-8 decoding for chunks that may end in the middle of a character."""

(
    _READY,
    _ONE_LEFT,
    _TWO_LEFT,
    _THREE_LEFT,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)
# Well-formed byte sequences from the Unicode standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RULES = [
    (_READY, 0x00, 0x7F, _READY),
    (_READY, 0xC2, 0xDF, _ONE_LEFT),
    (_READY, 0xE0, 0xE0, _AFTER_E0),
    (_READY, 0xE1, 0xEC, _TWO_LEFT),
    (_READY, 0xED, 0xED, _AFTER_ED),
    (_READY, 0xEE, 0xEF, _TWO_LEFT),
    (_READY, 0xF0, 0xF0, _AFTER_F0),
    (_READY, 0xF1, 0xF3, _THREE_LEFT),
    (_READY, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_LEFT, 0x80, 0xBF, _READY),
    (_TWO_LEFT, 0x80, 0xBF, _ONE_LEFT),
    (_THREE_LEFT, 0x80, 0xBF, _TWO_LEFT),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_LEFT),
    (_AFTER_ED, 0x80, 0x9F, _ONE_LEFT),
    (_AFTER_F0, 0x90, 0xBF, _TWO_LEFT),
    (_AFTER_F4, 0x80, 0x8F, _TWO_LEFT),
]
_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _TRANSITION_RULES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Incremental decoder whose output is independent of chunk boundaries. Malformed sequences become U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by this chunk, buffering any incomplete trailing sequence."""
        data = self._unfinished + chunk
        # UTF-8 is self-synchronising, so the state after the chunk depends only on its last few bytes.
        state, n_pending = _READY, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _TRANSITIONS:
                state, n_pending = _READY, 0
            state = _TRANSITIONS.get((state, byte), _READY)
            n_pending = 0 if state == _READY else n_pending + 1
        self._unfinished = data[len(data) - n_pending :]
        return data[: len(data) - n_pending].decode(errors="replace")

    def close(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ended mid-character and an empty string otherwise."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
