"""Extract lines, words and hashed n-grams from a batch of texts as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.tokenizer import flatten

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The mask at index n keeps the first n bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Items(NamedTuple):
    """Tokens or n-grams in order of occurrence, as parallel arrays of text indices (``owners``) and 64-bit hashes."""

    owners: np.ndarray
    hashes: np.ndarray

    def distinct(self, bits: int = 40) -> "Items":
        """Deduplicate the items within each text, truncating hashes to their leading ``bits``."""
        keys = np.sort(self.owners.astype(np.uint64) << bits | self.hashes >> 64 - bits)
        keys = keys[np.diff(keys, prepend=keys[:1] + 1) != 0]
        return Items((keys >> bits).astype(np.intp), keys & (1 << bits) - 1)

    def runs(self, size: int) -> "Items":
        """Return the hashed n-grams of ``size`` consecutive items within each text."""
        count = max(len(self.owners) - size + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, size):
            hashes = _mix_bits(hashes) + self.hashes[shift : shift + count]
        in_same_text = self.owners[:count] == self.owners[size - 1 :]
        return Items(self.owners[:count][in_same_text], _mix_bits(hashes[in_same_text]))


class TextBatch:
    """Non-null texts, split into ``lines`` on line feeds and ``words`` on whitespace. Blank lines are dropped."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.offsets = flatten(texts)
        lines = pc.split_pattern(texts, "\n")
        tokens = pc.utf8_split_whitespace(lines.flatten())
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        line_of_word = pc.list_parent_indices(tokens).to_numpy()[is_word]
        text_of_line = pc.list_parent_indices(lines).to_numpy()

        self.spellings = tokens.flatten().filter(is_word)
        self.words = Items(text_of_line[line_of_word], _hash_words(self.spellings))
        non_blank_lines = np.flatnonzero(np.bincount(line_of_word))
        self.lines = pa.table(
            {
                "owner": text_of_line[non_blank_lines],
                "line": lines.flatten().take(non_blank_lines),
            }
        )

    def characters(self) -> Items:
        """Return the hashed byte 4-grams of each text."""
        text_indices = np.repeat(
            np.arange(len(self.texts), dtype=np.int32), np.diff(self.offsets)
        )
        in_same_text = text_indices[:-3] == text_indices[3:]
        return Items(
            text_indices[3:][in_same_text],
            _view_at_byte_offsets(self.data, "<u4")[:-3][in_same_text]
            * _HASH_MULTIPLIER,
        )

    def count(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the occurrences of each text in ``text_indices``, or sum its ``weights`` if given."""
        return np.bincount(text_indices, weights, len(self.texts))


def _view_at_byte_offsets(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return an overlapping view of the ``dtype`` value that starts at each byte offset."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word from its length and its first, middle and last eight bytes, which cover most words in full."""
    data, offsets = flatten(words)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    windows = _view_at_byte_offsets(data, "<u8")
    hashes = sizes.astype(np.uint64)
    mask = _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
    extra_bytes = np.maximum(sizes - 8, 0)
    for positions in (starts, starts + extra_bytes // 2, starts + extra_bytes):
        hashes = _mix_bits(hashes) + (windows[positions] & mask)
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 31) * _HASH_MULTIPLIER
