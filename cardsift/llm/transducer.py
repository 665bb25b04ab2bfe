"""Byte-pair encoding as a finite-state transducer (Berglund and van der Merwe, 2023; Cognetta and Okazaki, 2024).

A token sequence is the canonical encoding of its bytes if and only if every adjacent pair is canonical. The merges
therefore define a nondeterministic transducer that consumes a token byte by byte and may complete it if it is
compatible with the previous token. A deterministic state is the set of candidate parses, each with its pending tokens
(completed but not yet emitted). Tokens shared by all parses are emitted immediately, so lookahead is bounded by the
merges rather than by the text.

The full state set would not fit in memory, so states are built lazily when first reached.
"""

import base64
from os.path import commonprefix

from cardsift.llm.tokenizer import packed

# The transition cache is reset when it reaches this many entries (about 100 MB).
MAX_TRANSITIONS = 300_000

_SINGLE_BYTES = [bytes([value]) for value in range(256)]

# The pending tokens (completed but not yet emitted) and the byte prefix of the current token.
ParseState = tuple[tuple[int, ...], bytes]


def parse_ranks(rank_file: bytes) -> list[bytes]:
    """Parse lines of a Base64 token and its rank into a list ordered by rank. A token's rank is its id."""
    tokens_by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    tokens = [tokens_by_rank.get(rank) for rank in range(len(tokens_by_rank))]
    if None in tokens or sorted(tokens[: len(_SINGLE_BYTES)]) != _SINGLE_BYTES:
        raise ValueError("Ranks must have no gaps, and begin with the 256 single bytes")
    return tokens


class MergeTable:
    """Maps each multi-byte token to the pair it is merged from. Rejects vocabularies that merges cannot produce."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self._parts: list[tuple[int, int] | None] = [None] * len(_SINGLE_BYTES)
        self._merged: dict[tuple[int, int], int] = {}
        for rank in range(len(_SINGLE_BYTES), len(tokens)):
            pair = self._last_merge(tokens[rank], rank)
            self._parts.append(pair)
            self._merged[pair] = rank

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Undoes their merges in reverse order to check whether a merge across the boundary would have taken priority.
        Among merges of equal rank, the leftmost is applied first.
        """
        next_rank = len(self._parts)
        while self._merged.get((left, right), next_rank) >= next_rank:
            if left < len(_SINGLE_BYTES) and right < len(_SINGLE_BYTES):
                return True
            if left > right:
                next_rank, left = left, self._parts[left][1]
            else:
                next_rank = right + 1
                right = self._parts[right][0]
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_index in range(len(token) - 1, 0, -1):
            left = self.ranks.get(token[:split_index], rank)
            right = self.ranks.get(token[split_index:], rank)
            if left < rank and right < rank and self.stay_apart(left, right):
                return left, right
        raise ValueError(f"Token {rank} is not a merge of two earlier ones")


class Transducer:
    """Converts bytes to token ids, with one table lookup per byte once the transitions are cached."""

    def __init__(self, tokens: list[bytes], max_transitions: int = MAX_TRANSITIONS):
        self._merges = MergeTable(tokens)
        self._beginnings = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._states: dict[tuple[ParseState, ...], int] = {}
        self._readings: dict[int, tuple[ParseState, ...]] = {}
        self._start_afresh()

    @property
    def transitions(self) -> int:
        """The number of cached transitions."""
        return len(self._transitions)

    def encode(self, piece: bytes) -> bytes:
        """Return the packed ids of a single pre-token, within which any adjacent bytes may merge."""
        emitted, pending = self.read(piece)
        return emitted + pending

    def read(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the packed ids that further input cannot change, and the pending ids to flush if input ends here."""
        state = 0
        output = []
        transitions = self._transitions
        for byte in data:
            state, ids = transitions.get(state + byte) or self._add_transition(
                state, byte
            )
            output.append(ids)
        return b"".join(output), packed(self._readings[state][-1][0])

    def _add_transition(self, state: int, byte: int) -> tuple[int, bytes]:
        parses = self._readings[state]
        if len(self._transitions) >= self._max_transitions:
            self._start_afresh()
            state = self._state_of(parses)

        next_parses, completed = [], None
        for pending, prefix in parses:
            prefix += _SINGLE_BYTES[byte]
            if prefix in self._beginnings:
                next_parses.append((pending, prefix))
            # The encoding is unique, so exactly one parse can complete its token here.
            if not completed and (token := self._merges.ranks.get(prefix)) is not None:
                if not pending or self._merges.stay_apart(pending[-1], token):
                    completed = (*pending, token)
        next_parses.append((completed, b""))

        if emitted := next_parses[0][0] and commonprefix(
            [pending for pending, _ in next_parses]
        ):
            next_parses = [
                (pending[len(emitted) :], prefix) for pending, prefix in next_parses
            ]
        transition = self._transitions[state + byte] = self._state_of(
            tuple(next_parses)
        ), packed(emitted)
        return transition

    def _state_of(self, parses: tuple[ParseState, ...]) -> int:
        """Get or create the state id for the parses. Ids are multiples of 256, so ``state + byte`` is a unique key."""
        state = self._states.setdefault(parses, len(self._states) * len(_SINGLE_BYTES))
        self._readings.setdefault(state, parses)
        return state

    def _start_afresh(self) -> None:
        for table in (self._transitions, self._states, self._readings):
            table.clear()
        self._state_of((((), b""),))
