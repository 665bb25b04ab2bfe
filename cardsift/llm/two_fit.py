"""Best-two-fit bin packing (Friesen and Langston, 1991) on a histogram of lengths.

Items of equal length are interchangeable, so each packing pattern is repeated for as long as enough items remain.
Running time and plan size therefore depend only on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (item count per length) with the number of bins that use it."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        pattern = _fill_next_bin(remaining.copy(), capacity)
        num_bins = int(
            min(remaining[length] // count for length, count in pattern.items())
        )
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
        yield pattern, num_bins


def _fill_next_bin(remaining: np.ndarray, capacity: int) -> Counter:
    """Greedily add the longest items that fit, then swap the shortest for a pair if that leaves less free space."""
    pattern, free_space = Counter(), capacity
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        length = int(candidates[-1])
        pattern[length] = int(min(remaining[length], free_space // length))
        remaining[length] -= pattern[length]
        free_space -= pattern[length] * length

    shortest = min(pattern)
    pair = _find_best_fit_pair(remaining, free_space + shortest)
    return (
        pattern - Counter([shortest]) + Counter(pair)
        if sum(pair) > shortest
        else pattern
    )


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the lengths of the two items that best fill ``free_space``, or an empty tuple if no pair fits."""
    lengths = np.flatnonzero(remaining[:free_space])
    partner_indices = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    partner_indices -= (partner_indices == np.arange(len(lengths))) & (
        remaining[lengths] < 2
    )
    totals = np.where(partner_indices >= 0, lengths + lengths[partner_indices], 0)
    if not totals.any():
        return ()
    # Break ties by choosing the most balanced pair, which saves short items for small gaps.
    best_index = np.lexsort((np.minimum(lengths, lengths[partner_indices]), totals))[-1]
    return int(lengths[best_index]), int(lengths[partner_indices[best_index]])
