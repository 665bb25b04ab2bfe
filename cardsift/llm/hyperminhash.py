"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

Each shingle hashes to one of 256 buckets. A bucket's 16-bit register stores only the leading-zero count and the next ten
bits of its minimum hash. Short texts leave some buckets empty; each empty bucket copies the first non-empty one in its
own random permutation (Shrivastava, "Optimal densification", 2017), so the register match rate estimates the Jaccard
similarity.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
SHINGLE = np.dtype("<u8")
REGISTER = np.dtype("<u2")

# Expected fraction of matching registers for disjoint sets of equal size (the paper's approximation).
_COLLISION_PROBABILITY = 0.169919487159739 / (1 << MANTISSA_BITS)
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 31) * _MULTIPLIER
    return values


# Row b lists the donor buckets of b in order, starting with b itself; _DONOR_RANKS[d, b] is the index of d in that row.
_DONOR_BUCKETS = np.argsort(
    _mix_hashes(np.arange(BUCKETS**2, dtype=SHINGLE) * _MULTIPLIER).reshape(
        BUCKETS, BUCKETS
    )
    * ~np.eye(BUCKETS, dtype=bool)
).astype(np.uint8)
_DONOR_RANKS = np.argsort(_DONOR_BUCKETS).T.astype(np.uint8, order="C")


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a UTF-8 text's distinct shingles. A text with too few words is one shingle.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), SHINGLE, len(words))
    shingles = hashes
    for offset in range(1, min(shingle_words, len(words))):
        shingles = shingles[:-1] * _MULTIPLIER + hashes[offset:]
    shingles = np.sort(_mix_hashes(shingles))
    return shingles[_run_start_mask(shingles)]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Return the HyperMinHash registers of a ``shingle_set``, or an empty array for the empty set."""
    if not len(shingles):
        return np.empty(0, REGISTER)
    buckets = (shingles >> 64 - BUCKET_BITS).astype(np.intp)
    is_bucket_min = _run_start_mask(buckets)
    filled_buckets = buckets[is_bucket_min]
    # A double represents 53 bits exactly; its exponent gives the leading-zero count and its fraction the remaining bits.
    fraction, exponent = np.frexp(shingles[is_bucket_min] << BUCKET_BITS >> 11 | 1)
    registers = np.empty(BUCKETS, REGISTER)
    registers[filled_buckets] = (53 - exponent << MANTISSA_BITS) + np.floor(
        (2 * fraction - 1) * (1 << MANTISSA_BITS)
    )
    return registers[
        _DONOR_BUCKETS[np.arange(BUCKETS), _DONOR_RANKS[filled_buckets].min(axis=0)]
    ]


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, correcting for chance collisions of the short registers."""
    collision_rate = (
        _COLLISION_PROBABILITY * 4 * size * other_sizes / (size + other_sizes) ** 2
    )
    return ((other_registers == registers).mean(axis=1) - collision_rate) / (
        1 - collision_rate
    )


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``similarity`` is at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
