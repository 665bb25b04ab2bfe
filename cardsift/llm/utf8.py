"""An incremental UTF-8 state machine for byte streams whose chunks may end mid-character."""

import numpy as np

REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

(
    _BETWEEN,
    _FAULT,
    _NEEDS_1,
    _NEEDS_2,
    _NEEDS_3,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = _STATES = range(9)

# Well-formed byte sequences from the Unicode Standard, as (state, min byte, max byte, next state).
_TRANSITION_RULES = (
    (_BETWEEN, 0x00, 0x7F, _BETWEEN),
    (_BETWEEN, 0xC2, 0xDF, _NEEDS_1),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _NEEDS_2),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _NEEDS_2),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _NEEDS_3),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_AFTER_E0, 0xA0, 0xBF, _NEEDS_1),
    (_AFTER_ED, 0x80, 0x9F, _NEEDS_1),
    (_AFTER_F0, 0x90, 0xBF, _NEEDS_2),
    (_AFTER_F4, 0x80, 0x8F, _NEEDS_2),
    (_NEEDS_3, 0x80, 0xBF, _NEEDS_2),
    (_NEEDS_2, 0x80, 0xBF, _NEEDS_1),
    (_NEEDS_1, 0x80, 0xBF, _BETWEEN),
)


def _build_transition_table() -> np.ndarray:
    table = np.full((len(_STATES), 256), _FAULT, np.uint8)
    for state, min_byte, max_byte, next_state in _TRANSITION_RULES:
        table[state, min_byte : max_byte + 1] = next_state
    return table


_TRANSITION_TABLE = _build_transition_table()


class Utf8StateMachine:
    """Emits only complete characters, replacing each invalid byte and each truncated sequence with U+FFFD."""

    def __init__(self) -> None:
        self._begun = b""

    def feed(self, chunk: bytes) -> bytes:
        """Consume a chunk and return the valid UTF-8 it completes. An incomplete trailing character is buffered."""
        buffer, self._begun = self._begun + chunk, b""
        if buffer.isascii():
            return buffer
        data = np.frombuffer(buffer, np.uint8)
        starts, ends, states = _characters(data)
        if len(states) and states[-1] > _FAULT:
            buffer, self._begun = buffer[: starts[-1]], buffer[starts[-1] :]
        is_malformed = states == _FAULT
        if not is_malformed.any() and (ends - starts).sum() == np.count_nonzero(
            data >= 0x80
        ):
            return buffer

        coverage = np.cumsum(
            np.bincount(starts, minlength=len(data) + 1)
            - np.bincount(ends, minlength=len(data) + 1)
        )
        orphan_offsets = np.flatnonzero((data >= 0x80) & (coverage[:-1] == 0))
        valid_bounds = np.sort(
            np.concatenate(
                [
                    starts[is_malformed],
                    ends[is_malformed],
                    orphan_offsets,
                    orphan_offsets + 1,
                    [0, len(buffer)],
                ]
            )
        )
        return REPLACEMENT_BYTES.join(
            buffer[start:end] for start, end in valid_bounds.reshape(-1, 2)
        )

    def finish(self) -> bytes:
        """Flush at end of input, returning U+FFFD if a character is incomplete, and reset the state for reuse."""
        pending, self._begun = self._begun, b""
        return REPLACEMENT_BYTES if pending else b""


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, end offset and final state of each non-ASCII character.

    A leading byte resets the state machine from any state, so all sequences can be scanned in parallel.
    """
    starts = np.flatnonzero(data >= 0xC0)
    ends = starts + 1
    states = _TRANSITION_TABLE[_BETWEEN, data[starts]]
    while len(active := np.flatnonzero((states > _FAULT) & (ends < len(data)))):
        states[active] = _TRANSITION_TABLE[states[active], data[ends[active]]]
        ends[active] += states[active] != _FAULT
    return starts, ends, states
