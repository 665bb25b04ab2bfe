"""A blocked Bloom filter stored as a DataFrame with one row per 512-bit block (Putze, Sanders and Singler, 2007).

Each key sets one bit in each of the eight words of a single block. The filter can therefore be built with one
aggregation and probed with one broadcast join, without shuffling the probe side.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
BITS_PER_KEY = 16

# Cap on the filter size, regardless of key count: 64 MB of bits, or about 120 MB as a broadcast table.
MAX_BLOCKS = 1 << 20
# The largest filter has a false positive rate of about 1 in 1,000 at this key count, and 1 in 3 at four times as many.
MAX_KEYS = MAX_BLOCKS * BLOCK_BITS // BITS_PER_KEY


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` holds ``block`` and ``block_words`` for the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, keys: DataFrame, key_col: str, bits_per_key: float = BITS_PER_KEY
    ) -> "BlockedBloomFilter":
        """Build a filter from materialized keys.

        If the size is capped at ``MAX_BLOCKS``, each key gets fewer bits and the false positive rate rises.
        """
        n_blocks = min(
            max(math.ceil(keys.count() * bits_per_key / BLOCK_BITS), 1), MAX_BLOCKS
        )
        words = array(*map(bit_or, _bit_masks(key_col))).alias("block_words")
        return cls(
            materialize(
                keys.groupBy(_block_index(key_col, n_blocks).alias("block")).agg(words)
            ),
            n_blocks,
        )

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add ``maybe``: true for keys in the filter and for occasional false positives, and false for null keys."""
        joined_df = df.withColumn("block", _block_index(key_col, self.n_blocks)).join(
            broadcast(self.blocks), "block", "left"
        )
        words = col("block_words")
        bit_checks = (
            words[i].bitwiseAND(mask) != 0 for i, mask in enumerate(_bit_masks(key_col))
        )
        might_contain = reduce(
            lambda acc, is_set: acc & is_set,
            bit_checks,
            words.isNotNull() & col(key_col).isNotNull(),
        )
        return joined_df.withColumn("maybe", might_contain).drop("block", "block_words")


def bloom_left_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Left join to a materialized ``lookup_df`` with unique keys. Rows its Bloom filter rejects skip the join."""
    probed_df = BlockedBloomFilter.build(lookup_df, join_key, bits_per_key).probe(
        df, join_key
    )
    joined_df = lookup_join(probed_df.filter("maybe"), lookup_df, [join_key], salt_by)
    return joined_df.unionByName(
        probed_df.filter("NOT maybe"), allowMissingColumns=True
    ).drop("maybe")


def _block_index(key_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(n_blocks))


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask for each word, with the bit position taken from six bits of a second hash."""
    positions = (
        f"int(shiftright(xxhash64(1, {key_col}), {6 * i}) & 63)"
        for i in range(WORDS_PER_BLOCK)
    )
    return [expr(f"shiftleft(1L, {position})") for position in positions]
