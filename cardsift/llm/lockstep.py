"""Align two tokenizations of a batch of documents with a vectorized two-pointer merge.

Tokens are represented by their end byte offsets in the concatenated documents. The state array has one lane per
document, holding an A pointer, a B pointer and the index of the last A token. Each step links the two current tokens in
every lane and advances the pointer whose token ends first. If both end at the same offset (a shared boundary, or cut),
both advance. Finished lanes are dropped. The number of steps therefore equals the number of links in the longest lane,
so long documents are split at shared boundaries into several lanes to keep it low.
"""

from typing import NamedTuple

import numpy as np

LANE_TOKENS = 128


class Links(NamedTuple):
    """All overlapping token pairs in text order: their A and B indices, and whether both end at the same offset."""

    a: np.ndarray
    b: np.ndarray
    is_cut: np.ndarray


def merge_in_lockstep(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_offsets: np.ndarray,
    lane_tokens: int = LANE_TOKENS,
) -> Links:
    """Link overlapping tokens. Tokens must be non-empty, and A and B must share each boundary in ``a_offsets``."""
    # The sum of the two pointers increases at every step, so it gives each link a unique slot in text order.
    a_index_by_slot = np.full(len(a_ends) + len(b_ends), -1, np.int32)
    is_cut_by_slot = np.zeros(len(a_index_by_slot), bool)
    state = _init_lanes(a_ends, b_ends, a_offsets, lane_tokens)
    while state.size:
        a, b, last_a = state
        slot, end_diff = a + b, a_ends[a] - b_ends[b]
        a_index_by_slot[slot], is_cut_by_slot[slot] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (active := a <= last_a).all():
            state = state.compress(active, axis=1)
    slots = np.flatnonzero(a_index_by_slot >= 0)
    a = a_index_by_slot[slots].astype(np.intp)
    return Links(a, slots - a, is_cut_by_slot[slots])


def _init_lanes(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray, lane_tokens: int
) -> np.ndarray:
    """Create one lane per document, splitting after every ``lane_tokens``-th A token if it ends at a shared boundary."""
    split_candidates = np.arange(lane_tokens - 1, len(a_ends), lane_tokens)
    is_cut = (
        b_ends[np.searchsorted(b_ends, a_ends[split_candidates])]
        == a_ends[split_candidates]
    )
    lane_bounds = np.union1d(a_offsets, split_candidates[is_cut] + 1)
    lane_starts = lane_bounds[:-1]
    start_bytes = np.where(lane_starts > 0, a_ends[lane_starts - 1], 0)
    return np.stack(
        [
            lane_starts,
            np.searchsorted(b_ends, start_bytes, side="right"),
            lane_bounds[1:] - 1,
        ]
    )
