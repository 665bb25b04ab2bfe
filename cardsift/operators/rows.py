"""General DataFrame helpers for deduplication, top-N selection, value counts and small summary tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.hashing import hash_uniform
from cardsift.functions.literals import literal_array

SUMMARY_ROWS_SETTING = "spark.cardsift.maxSummaryRows"
DEFAULT_SUMMARY_ROWS = 10_000

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Salt bucket counts for the successive prefilter passes used when N exceeds Spark's window group limit threshold.
_PREFILTER_SALT_BUCKETS = (4_096, 64)
_NUM_COVERING_RANGES = 64
_MAX_DUPLICATES = 100_000


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Rows that tie on those columns must be exact duplicates.

    Using an aggregate instead of a window allows map-side aggregation before the shuffle and pruning of unused
    columns from the scan.
    """
    sort_key = (
        order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
    )
    latest_values = [
        expr(f"max_by(`{name}`, {sort_key}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values)


def is_unique(rows: DataFrame, key: str) -> bool:
    """Return whether ``key`` is unique, treating null as a regular value. Only the key column is shuffled."""
    return rows.groupBy(key).count().where("count > 1").isEmpty()


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    A large group is never shuffled whole to a single task. Spark applies small limits map-side; for larger limits, rows
    are prefiltered over progressively fewer salt buckets.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = candidates.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked.where(f"{rank_col} <= {count}")

    if count > int(rows.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        rows = rows.withColumn(
            "lane", F.hash("*").cast("bigint") + spark_partition_id()
        )
        for num_buckets in _PREFILTER_SALT_BUCKETS:
            rows = take_top_n(
                rows.withColumn("lane", pmod("lane", num_buckets)), *keys, "lane"
            )
        rows = rows.drop("lane")
    return take_top_n(rows, *keys)


def repeated(rows: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Replicate each row by its ``count_col`` value (1 to ``max_count``). Very large counts are split across tasks."""
    if max_count > _MAX_DUPLICATES:
        is_large = col(count_col) > _MAX_DUPLICATES
        chunks_sql = f"explode(transform(sequence({count_col}, 1, -{_MAX_DUPLICATES}), rest -> least(rest, {_MAX_DUPLICATES})))"
        chunked = rows.where(is_large).withColumn(count_col, expr(chunks_sql))
        rows = rows.where(~is_large).union(
            chunked.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        )
    return rows.withColumn(count_col, expr(f"explode(sequence(1, {count_col}))")).drop(
        count_col
    )


def sample_by_hash(rows: DataFrame, max_rows: int, *id_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``id_cols``. Rows are filtered map-side before any shuffle."""
    uniform_hash = hash_uniform(*id_cols)
    return (
        rows.where(uniform_hash < max_rows / max(rows.count(), 1))
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without Spark inlining them into later filters or lambdas, as ``withColumns`` allows."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def value_counts(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the ``count`` of each ``value`` (cast to string) per key and ``feature``.

    Rows are pre-aggregated by feature combination, so only the distinct combinations are unpivoted.
    """
    combinations = rows.groupBy(*keys, *features).count()
    stack_args = ", ".join(f"'{name}', string({name})" for name in features)
    unpivoted = combinations.selectExpr(
        *keys, "count", f"stack({len(features)}, {stack_args}) AS (feature, value)"
    )
    return unpivoted.groupBy(*keys, "feature", "value").agg(expr("sum(count) AS count"))


def with_placeholder_rows(rows: DataFrame, **groups: Sequence[str]) -> DataFrame:
    """Add an otherwise null row for every combination of the given values, so that empty groups are reported too."""
    placeholders = rows.sparkSession.sql("SELECT 1").select()
    for column, values in groups.items():
        placeholders = placeholders.withColumn(
            column, explode(lit(list(values)).cast("array<string>"))
        )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def collect_summary(
    summary: DataFrame, description: str, max_rows: int | None = None
) -> list[Row]:
    """Collect a small DataFrame. Above the row limit, raise instead of truncating or exhausting driver memory."""
    hint = ""
    if max_rows is None:
        max_rows = int(
            summary.sparkSession.conf.get(
                SUMMARY_ROWS_SETTING, str(DEFAULT_SUMMARY_ROWS)
            )
        )
        hint = f"; raise {SUMMARY_ROWS_SETTING} if there really are more"
    rows = summary.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}{hint}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers and strings from a plan literal that is evaluated entirely in the JVM."""
    return spark.range(1, numPartitions=1).select(
        inline(literal_array(records, schema))
    )


def compute_value_ranges(
    rows: DataFrame, column: Column | str
) -> list[tuple[int, int]]:
    """Return a few tight, inclusive ranges that cover all non-null values of an integer column."""
    values = rows.select(column).toDF("value").dropna()
    low, high = values.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return []
    buckets = values.groupBy(
        expr(f"value DIV {(high - low) // _NUM_COVERING_RANGES + 1}")
    )
    return sorted(
        (start, end)
        for _, start, end in buckets.agg(F.min("value"), F.max("value")).collect()
    )


def in_ranges(column: str, ranges: Iterable[tuple]) -> Column:
    """Build a predicate that checks whether a column is in any of the inclusive ranges, whose bounds are SQL literals.

    On a stored table, the predicate is pushed down to the scan, which skips row groups and pages outside the ranges.
    """
    return expr(
        " OR ".join(
            f"{column} >= {start} AND {column} <= {end}" for start, end in ranges
        )
        or "false"
    )


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown filter for another table's scan that covers all integer values of ``column`` in ``rows``."""
    return in_ranges(column, compute_value_ranges(rows, column))
