"""Deterministic hash-based sampling. Unlike ``rand(seed)``, results depend on the row key, not on partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    get,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def seeded_md5(seed: int, salt: str, key: str) -> Column:
    """Return the hex MD5 digest of ``seed:salt:key``. Different salts give independent values."""
    return md5(concat(lit(f"{seed}:{salt}:"), expr(f"string({key})")))


def hash_randint(seed: int, salt: str, key: str, low: int, high: int) -> Column:
    """Derive a uniform integer between ``low`` and ``high``, inclusive, from the digest's first 32 bits."""
    return (
        conv(substring(seeded_md5(seed, salt, key), 1, 8), 16, 10).cast("bigint")
        % (high - low + 1)
        + low
    )


def hash_choice(seed: int, salt: str, key: str, values: Sequence) -> Column:
    """Pick one of ``values`` with uniform probability."""
    return get(
        lit(list(values)), hash_randint(seed, salt, key, 0, len(values) - 1).cast("int")
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash of the columns. Null flags are included because Spark's ``xxhash64`` skips nulls."""
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})")
