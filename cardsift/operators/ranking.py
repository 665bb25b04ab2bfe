"""Flag an exact top percentage of rows without a single-partition sort."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, lit, percentile_approx, spark_partition_id

from cardsift.sources.scratch import materialize

RANK_ACCURACY = 10_000
MIN_RANGES = 16

# Up to this rank, each task's top-k rows are merged directly. Above it, there would be too many rows to merge.
MAX_MERGED_RANK = 10_000


def with_top_flag(
    rows: DataFrame, score: str, id_col: str, percent: int, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for exactly the top ``percent`` of rows by score, rounded up. Ties favour the smaller id.

    ``rows`` is evaluated several times, so it should be cheap to compute.
    """
    rank = -(-rows.count() * percent // 100)
    if rank == 0:
        return rows.withColumn(flag_col, lit(False))
    keys = rows.select(col(score).alias("score"), col(id_col).alias("row_id"))
    if rank > MAX_MERGED_RANK:
        keys = _get_top_candidates(keys, percent)
    while rank > MAX_MERGED_RANK:
        keys, rank = _find_range_containing_rank(keys, rank)
    cutoff = _get_row_at_rank(keys, rank)
    wins_tiebreak = (col(score) == cutoff.score) & (col(id_col) <= cutoff.row_id)
    return rows.withColumn(flag_col, (col(score) > cutoff.score) | wins_tiebreak)


def _get_top_candidates(keys: DataFrame, percent: int) -> DataFrame:
    """Return a superset of the top ``percent``, using an approximate quantile lowered by more than its error bound."""
    quantile = max(1 - percent / 100 - 2 / RANK_ACCURACY, 0)
    (min_score,) = keys.select(
        percentile_approx("score", quantile, RANK_ACCURACY)
    ).first()
    return keys.filter(col("score") >= min_score)


def _find_range_containing_rank(keys: DataFrame, rank: int) -> tuple[DataFrame, int]:
    """Range-partition the rows and return the partition containing ``rank``, with the rank relative to it."""
    num_partitions = max(keys.sparkSession.sparkContext.defaultParallelism, MIN_RANGES)
    partitioned = keys.repartitionByRange(num_partitions, desc("score"), "row_id")
    ranges = materialize(partitioned.withColumn("range", spark_partition_id()))
    for partition_id, row_count in sorted(ranges.groupBy("range").count().collect()):
        if rank <= row_count:
            return ranges.filter(col("range") == partition_id).drop("range"), rank
        rank -= row_count
    raise RuntimeError("The rows changed between two readings")


def _get_row_at_rank(keys: DataFrame, rank: int) -> Row:
    return keys.orderBy(desc("score"), "row_id").offset(rank - 1).first()
