"""Handle data skew: keep tasks balanced when one key, such as a corporate customer, holds a large share of all rows."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, xxhash64

from cardsift.operators.rows import create_literal_df
from cardsift.sources.scratch import materialize_bucketed

HOT_KEY_SETTING = "spark.cardsift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 20_000
MAX_SALT_BUCKETS = 16_384
TASK_ROWS_SETTING = "spark.cardsift.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 20
_BYTES_PER_BUSY_CORE = 32 << 20
_ALL_SALTS_SQL = "sequence(0, coalesce(lanes, 1) - 1)"


def get_hot_key_threshold(rows: DataFrame) -> int:
    """Return the row count above which a key is considered hot and worth splitting."""
    return int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_hot_keys(rows: DataFrame, key: Column) -> dict[object, int]:
    """Estimate the row counts of the hot values of ``key`` from a sample, to avoid shuffling every key.

    The estimates only affect partitioning. Any value outside the top ``MAX_HOT_KEYS`` holds less than
    ``1 / MAX_HOT_KEYS`` of all rows.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY / get_hot_key_threshold(rows), 1.0)
    sample_counts = (
        rows.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_keys = (
        sample_counts.filter(col("count") > fraction * get_hot_key_threshold(rows))
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {value: round(count / fraction) for value, count in hot_keys.collect()}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_source: str,
    traffic: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with one row per key.

    A table within the session's broadcast threshold is broadcast; a larger one uses a salted join, with the salt
    derived from the ``salt_source`` column. Pass ``traffic`` to sample hot keys from a cheaper DataFrame than ``rows``.

    ``rows`` may be a stream. Streams cannot be sampled, so hot keys then come from ``traffic``, such as the stream's
    history. A table that is not broadcast is then materialized once as a bucketed table, so that no micro-batch
    recomputes or reshuffles it.

    With ``distinct``, rows are deduplicated, reusing the join's shuffle if it has one. Duplicates of a hot
    ``salt_source`` value would skew that shuffle, so if there is such a value, rows are deduplicated before the join.
    """
    can_broadcast = fits_broadcast(table)
    sample_source = rows if traffic is None else traffic
    if distinct and (
        can_broadcast or rows.isStreaming or estimate_hot_keys(rows, col(salt_source))
    ):
        rows, distinct = rows.distinct(), False
    if can_broadcast:
        return rows.join(broadcast(table), list(keys), "left")
    bucket_counts = (
        {}
        if sample_source.isStreaming
        else compute_salt_bucket_counts(sample_source, keys)
    )
    return salted_left_join(rows, table, keys, salt_source, bucket_counts, distinct)


def compute_salt_bucket_counts(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salt buckets it needs. Null is treated like any other key."""
    hot_key_counts = estimate_hot_keys(rows, xxhash64(*keys))
    rows_per_bucket = get_hot_key_threshold(rows)
    return {
        key_hash: min(math.ceil(count / rows_per_bucket), MAX_SALT_BUCKETS)
        for key_hash, count in hot_key_counts.items()
    }


def salted_left_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_source: str,
    bucket_counts: dict[int, int],
    distinct: bool = False,
) -> DataFrame:
    """Left join, salting each hot key's rows by ``salt_source`` and replicating its ``table`` row to every salt bucket.

    With ``distinct``, duplicate rows get the same salt and are deduplicated in the task that joins them.
    """

    def left_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        if distinct:
            repartition = partial(
                in_small_tasks, keys=join_keys, row_count=rows.count()
            )
            left = repartition(left).distinct()
            right = repartition(right)
        return left.join(
            materialize_bucketed(right, join_keys) if left.isStreaming else right,
            join_keys,
            "left",
        )

    if not bucket_counts:
        return left_join(rows, table, list(keys))
    bucket_counts_df = broadcast(
        create_literal_df(
            rows.sparkSession, bucket_counts.items(), "key_hash bigint, lanes int"
        )
    )
    key_types = dict(rows.select(*keys).dtypes)

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        # Cast the keys first, because equal values of different types hash differently.
        key_hash = xxhash64(
            *(col(key).cast(sql_type) for key, sql_type in key_types.items())
        )
        joined_df = df.join(bucket_counts_df, key_hash == col("key_hash"), "left")
        return joined_df.withColumn("lane", expr(salt_sql)).drop("key_hash", "lanes")

    bucket_count_sql = "coalesce(lanes, 1)"
    salted_df = with_salt(
        rows,
        (
            f"pmod(hash({salt_source}), {bucket_count_sql})"
            if distinct
            else _row_salt(salt_source, bucket_count_sql)
        ),
    )
    return left_join(
        salted_df, with_salt(table, f"explode({_ALL_SALTS_SQL})"), [*keys, "lane"]
    ).drop("lane")


def left_join_details(
    table: DataFrame, detail_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left join a ``table`` with one row per integer key to several detail tables that may have many rows per key.

    Adaptive query execution cannot split skewed partitions on the right side of a left join. Each hot key is therefore
    salted in the detail table where it has the most rows, and its rows in the other tables are replicated to every salt
    bucket.
    """
    if all(map(fits_broadcast, detail_dfs)):
        return reduce(
            lambda acc, detail_df: acc.join(broadcast(detail_df), key, "left"),
            detail_dfs,
            table,
        )

    rows_per_bucket = get_hot_key_threshold(table)
    salt_plans = {}
    for index, detail_df in enumerate(detail_dfs):
        for value, count in estimate_hot_keys(
            detail_df.dropna(subset=key), col(key)
        ).items():
            salt_plans[value] = max(
                salt_plans.get(value, (0, 0)),
                (min(math.ceil(count / rows_per_bucket), MAX_SALT_BUCKETS), index),
            )
    if not salt_plans:
        return reduce(
            lambda acc, detail_df: acc.join(detail_df, key, "left"), detail_dfs, table
        )

    records = ((value, *plan) for value, plan in salt_plans.items())
    salt_plans_df = broadcast(
        create_literal_df(
            table.sparkSession, records, f"{key} bigint, lanes int, dealt_side int"
        )
    )
    result_df = (
        table.join(salt_plans_df, key, "left")
        .withColumn("lane", explode(expr(_ALL_SALTS_SQL)))
        .drop("lanes")
    )
    for index, detail_df in enumerate(detail_dfs):
        salted_df = detail_df.join(salt_plans_df, key, "left").selectExpr(
            "*", f"{_row_salt(key, 'lanes')} AS own_lane"
        )
        salt = expr(
            f"explode(if(dealt_side = {index}, array(own_lane), {_ALL_SALTS_SQL})) AS lane"
        )
        joined_df = result_df.join(
            salted_df.select(*detail_df.columns, salt, expr("true AS found")),
            [key, "lane"],
            "left",
        )
        # Drop empty salt buckets so they are not mistaken for an unmatched key.
        result_df = joined_df.filter(f"found OR NOT (dealt_side <=> {index})").drop(
            "found"
        )
    return result_df.drop("lane", "dealt_side")


def _row_salt(salt_source: str, bucket_count_sql: str) -> str:
    """Build the salt SQL. The partition ID spreads even exact duplicates and, unlike a random salt, is stable on task retry."""
    return f"int(pmod(bigint(hash({salt_source})) + spark_partition_id(), {bucket_count_sql}))"


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def in_small_tasks(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count`` to bound task size.

    Adaptive query execution sizes partitions by compressed bytes, but a chain of aggregations and sorts needs many
    times that much memory.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return rows.repartition(
        max(
            math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
        ),
        *keys,
    )


def use_all_cores(
    rows: DataFrame, bytes_per_core: int = _BYTES_PER_BUSY_CORE, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work; large inputs already have enough splits.

    Rows partitioned on the ``by`` columns need no further shuffle to be grouped or repartitioned by those columns.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_source_bytes = max(
        sources.apply(index).computeStats().sizeInBytes()
        for index in range(sources.size())
    )
    return (
        rows.repartition(num_cores, *by)
        if max_source_bytes < num_cores * bytes_per_core
        else rows
    )
