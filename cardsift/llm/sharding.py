"""Range-partition a table by key into shards of nearly equal size.

Splitters (range boundaries) are quantiles of a sample weighted by record size. The size of each range is then computed
exactly, and any range that is too large for a task or would overflow its shard is resampled and split again. A shard
consists of consecutive ranges, so no task ever holds a whole shard.

Records with the same key stay in one shard unless together they exceed the mean shard size, in which case they are
split by id. Implemented entirely with DataFrame expressions. Only one row per range is collected to the driver, and the
number of ranges is bounded.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructType

from cardsift.functions.hashing import hash_uniform
from cardsift.functions.literals import bisect_right_column
from cardsift.llm.frames import unwrap_rows, wrap_rows
from cardsift.operators.rows import with_columns_evaluated_once, create_literal_df
from cardsift.operators.skew import estimate_hot_keys
from cardsift.sources.scratch import materialize

# The sort key ``place`` is (key, tie). Tiebreakers are non-negative hashes, so these sentinels sort before and after
# all records of a key.
_BEFORE_KEY, _AFTER_KEY = -1, 1 << 62
_SAMPLES_PER_SPLIT = 8
_FEWEST_CUTS, _MOST_CUTS = 20, 4_096


@dataclass(frozen=True)
class ShardLayout:
    """Shard count, balance tolerance and range size limits.

    Each shard boundary is off by at most ``tolerance`` of the mean shard size, or by half the records of one key.

    Each range is sorted by one task. It holds at most ``range_bytes`` and at most ``1 / min_ranges`` of the table, but
    is not split for size below ``1 / max_ranges``. The range count is thus at most a small multiple of ``max_ranges``.
    """

    shards: int
    tolerance: float = 0.002
    range_bytes: int = 1 << 30
    min_ranges: int = 256
    max_ranges: int = 16_384


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    record_id: Column,
    layout: ShardLayout,
) -> DataFrame:
    """Add ``shard``, non-decreasing in ``key``, and ``slot``, a contiguous 0-based index in key order within the shard.

    Integer keys sort numerically and all others as strings, nulls first. A size that is null or below 1 counts as 1.
    Rows with the same key and id, including nulls, get consecutive slots; large groups of such duplicates are split
    like distinct rows. Existing ``shard`` and ``slot`` columns are replaced. Some shards stay empty if records are too
    few or too large, and empty input returns no rows.
    """
    if layout.shards < 1:
        raise ValueError("There must be at least one shard")
    key_type = (
        "bigint"
        if isinstance(records.select(key).schema[0].dataType, IntegralType)
        else "string"
    )
    weight = greatest(size.cast("bigint"), lit(1)).alias("size")
    rows, sort_keys = _break_sort_key_ties(
        wrap_rows(records, _build_sort_key(key.cast(key_type), record_id), weight)
    )

    splitters: list[tuple] = []
    while True:
        ranged = _with_range_index(sort_keys, splitters)
        range_stats = _measure(ranged)
        oversized = _find_oversized_ranges(range_stats, layout)
        if not oversized:
            break
        unique_splitters = {
            *splitters,
            *_sample_splitters(ranged, oversized, seed=len(splitters)),
        }
        splitters = sorted(
            unique_splitters, key=lambda splitter: (splitter[0] is not None, *splitter)
        )

    offsets = create_literal_df(
        records.sparkSession,
        _starts(range_stats, layout),
        "range int, shard int, first_slot bigint",
    )
    rows = _with_range_index(rows, splitters).join(broadcast(offsets), "range")
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("place")
    )
    return unwrap_rows(
        rows.withColumn("slot", col("first_slot") + row_number - 1), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet partitioned by ``shard`` and read it back."""
    sharded.write.partitionBy("shard").parquet(path)
    return read_shards(sharded.sparkSession, path, sharded.schema)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all stored shards. Filtering on ``shard`` prunes the scan to that partition."""
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def _build_sort_key(key: Column, *tiebreakers: Column) -> Column:
    return struct(
        key.alias("key"), shiftrightunsigned(xxhash64(*tiebreakers), 2).alias("tie")
    ).alias("place")


def _break_sort_key_ties(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows and their materialized sort keys and sizes.

    Rows with a hot sort key are materialized in full, each with a new tiebreaker.
    """
    sort_keys = materialize(rows.select("place", "size"))
    if not (hot_keys := estimate_hot_keys(sort_keys, xxhash64("place"))):
        return rows, sort_keys
    is_hot = xxhash64("place").isin(*hot_keys)
    salted_key = _build_sort_key(
        col("place.key"), col("place.tie"), monotonically_increasing_id()
    )
    salted_rows = materialize(rows.filter(is_hot).withColumn("place", salted_key))
    return rows.filter(~is_hot).union(salted_rows), sort_keys.filter(~is_hot).union(
        salted_rows.select(sort_keys.columns)
    )


def _with_range_index(rows: DataFrame, splitters: list[tuple]) -> DataFrame:
    """Add ``range``, the number of splitters less than or equal to the sort key ``place``."""
    splitter_schema = f"key {rows.schema['place'].dataType['key'].dataType.simpleString()}, tie bigint"
    return with_columns_evaluated_once(
        rows, range=bisect_right_column(col("place"), splitters, splitter_schema)
    )


def _measure(ranged: DataFrame) -> list[Row]:
    aggregates = (
        "sum(size) AS size",
        "count(1) AS records",
        "min(place) AS lowest",
        "max(place) AS highest",
    )
    return sorted(
        ranged.groupBy("range").agg(*map(expr, aggregates)).collect(),
        key=lambda stats: stats.range,
    )


def _compute_range_extents(
    range_stats: list[Row], layout: ShardLayout
) -> list[tuple[Row, int, float]]:
    """Return each range with the shard containing its midpoint and the overflow, in shards, that a split could remove.

    If a key fits in one shard, its ranges are treated as a single unit that must not be split.
    """
    total_size = sum(stats.size for stats in range_stats)
    offset = 0
    extents = []
    for (min_key, max_key), group in groupby(
        range_stats, lambda stats: (stats.lowest.key, stats.highest.key)
    ):
        key_ranges = list(group)
        keep_together = (
            min_key == max_key
            and sum(stats.size for stats in key_ranges) * layout.shards <= total_size
        )
        for unit in (
            [key_ranges] if keep_together else [[stats] for stats in key_ranges]
        ):
            start, offset = offset * layout.shards / total_size, offset + sum(
                stats.size for stats in unit
            )
            end = offset * layout.shards / total_size
            shard = min(int((start + end) / 2), layout.shards - 1)
            extents += [
                (
                    stats,
                    shard,
                    0 if keep_together else max(shard - start, end - shard - 1),
                )
                for stats in unit
            ]
    return extents


def _find_oversized_ranges(
    range_stats: list[Row], layout: ShardLayout
) -> list[tuple[Row, int]]:
    """Return the ranges that need splitting, each with its target number of parts."""
    total_size = sum(stats.size for stats in range_stats)
    max_size = max(
        min(layout.range_bytes, total_size / layout.min_ranges),
        total_size / layout.max_ranges,
    )
    return [
        (stats, min(max(int(3 * stats.size / max_size), _FEWEST_CUTS), _MOST_CUTS))
        for stats, _, overflow in _compute_range_extents(range_stats, layout)
        if stats.lowest != stats.highest
        and (stats.size > max_size or overflow > layout.tolerance)
    ]


def _sample_splitters(
    ranged: DataFrame, oversized: list[tuple[Row, int]], seed: int
) -> list[tuple]:
    """Return weighted sample quantiles of each oversized range. They fall between keys unless the range has one key."""
    plans = [
        (stats.range, stats.size / n_parts, stats.lowest.key == stats.highest.key)
        for stats, n_parts in oversized
    ]
    plan_df = create_literal_df(
        ranged.sparkSession, plans, "range int, part_size double, one_key boolean"
    )
    stride = col("part_size") / _SAMPLES_PER_SPLIT
    sampled_rows = ranged.join(broadcast(plan_df), "range").filter(
        hash_uniform("place", lit(seed)) * stride < col("size")
    )
    sample = sampled_rows.groupBy(*plan_df.columns, "place").agg(
        F.sum(greatest("size", stride)).alias("weight")
    )
    sample = sample.withColumn(
        "reached", F.sum("weight").over(Window.partitionBy("range").orderBy("place"))
    )
    quantile_counts = sample.selectExpr(
        "*",
        "floor(reached / part_size) - floor((reached - weight) / part_size) AS quantiles",
    )
    tie = when(col("one_key"), col("place.tie")).otherwise(_BEFORE_KEY)
    boundaries = (
        quantile_counts.filter("quantiles > 0")
        .groupBy("place.key", tie)
        .agg(F.sum("quantiles"))
        .collect()
    )

    splitters = [(key, tie) for key, tie, _ in boundaries]
    # Isolate any key or record that spans several quantiles in its own range.
    splitters += [
        (key, _AFTER_KEY if tie == _BEFORE_KEY else tie + 1)
        for key, tie, n_quantiles in boundaries
        if n_quantiles > 1
    ]
    # Guarantee progress: split every oversized range at least once, regardless of the sample.
    for (stats, _), (_, _, is_single_key) in zip(oversized, plans, strict=True):
        splitters.append(
            (stats.highest.key, stats.highest.tie if is_single_key else _BEFORE_KEY)
        )
    return splitters


def _starts(range_stats: list[Row], layout: ShardLayout) -> list[tuple[int, int, int]]:
    """Return (range, shard, first slot) for each range."""
    next_slot, offsets = [0] * layout.shards, []
    for stats, shard, _ in _compute_range_extents(range_stats, layout):
        offsets.append((stats.range, shard, next_slot[shard]))
        next_slot[shard] += stats.records
    return offsets
