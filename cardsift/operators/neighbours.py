"""Exact k-nearest-neighbour join that avoids a cross join of queries and points.

The distance is the sum of absolute coordinate differences, each capped by a limit: unbounded for numeric features and
1 for categorical ones. A k-d tree built on a bounded sample partitions the space into cells of roughly equal size, and
each cell is searched with its own local tree. Each query first searches its home cell, which gives a tight upper bound
on the distance to its neighbours. It is then routed only to the other cells that intersect that radius, and the
results are merged. The sample affects performance only, never the distances returned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from cardsift.operators.kd_tree import KdTree
from cardsift.operators.rows import top_n_per_group, create_literal_df, sample_by_hash
from cardsift.sources.scratch import materialize


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning settings for the nearest-neighbour search.

    Attributes:
        cell_points: Target number of points per cell, provided the sample is large enough for that many cells.
        sample_points: Maximum number of points to collect and broadcast. The cell count is at most 1/16 of this.
        task_queries: Maximum average number of queries per task for a cell. Cells with more queries are replicated.
    """

    cell_points: int = 20_000
    sample_points: int = 1_000_000
    task_queries: int = 100_000


_SAMPLE_PER_CELL = 64
# Salt buckets are hash-partitioned, so extra partitions make it less likely that two buckets share a task.
_TASKS_PER_SLOT = 2
_MAX_TASKS = 50_000


def nearest(
    queries: DataFrame,
    points: DataFrame,
    limits: Sequence[float],
    count: int,
    sizes: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the ``count`` nearest points for each query, with their ``distance`` and a 1-based ``rank``.

    Both inputs need a ``point`` column, an array of finite doubles. Their remaining columns are included in the output,
    must not share names, and must uniquely identify each row. Ties at the last rank are broken arbitrarily.
    """
    if count < 1:
        raise ValueError("count must be positive")
    spark = queries.sparkSession
    query_keys = queries.drop("point")
    point_keys = points.drop("point")
    # At most ``count`` identical points are ever needed. Dropping the rest stops duplicates from skewing a cell.
    points = materialize(
        top_n_per_group(points, ["point"], point_keys.columns, count, "copy").drop(
            "copy"
        )
    )
    num_cells = max(
        math.ceil(points.count() / sizes.cell_points),
        spark.sparkContext.defaultParallelism,
    )
    leaf_size = _min_leaf_size(count)
    sample = sample_by_hash(
        points, min(num_cells * leaf_size, sizes.sample_points), *point_keys.columns
    ).toArrow()
    tree = KdTree(
        _to_coordinate_matrix(sample["point"], limits),
        limits,
        leaf_size,
        least=max(count, leaf_size // 4),
    )

    cell_points = materialize(_assign_cells(points, tree))
    bounds = (
        array(*(agg_fn(col("point")[axis]) for axis in range(len(limits))))
        for agg_fn in (F.min, F.max)
    )
    tree.set_boxes(
        {
            cell: (low, high)
            for cell, low, high in cell_points.groupBy("cell").agg(*bounds).collect()
        }
    )
    search = partial(
        _search_cells, placed=cell_points, limits=limits, count=count, sizes=sizes
    )
    home_matches = materialize(
        search(_assign_cells(queries, tree).withColumn("radius", lit(math.inf)))
    )
    bounded = home_matches.filter("point IS NOT NULL").select(
        *queries.columns, col("distance").alias("radius")
    )
    candidates = home_matches.union(
        search(_to_cells_in_reach(bounded, tree, count))
    ).drop("point")
    return top_n_per_group(
        candidates, query_keys.columns, ["distance", *point_keys.columns], count, "rank"
    )


def _search_cells(
    visits: DataFrame,
    placed: DataFrame,
    limits: Sequence[float],
    count: int,
    sizes: SearchConfig,
) -> DataFrame:
    """For each (query, cell) pair in ``visits``, return the cell's ``count`` nearest points within ``radius``.

    Only the match at rank ``count`` retains the query's ``point``. A cell can have fewer than ``count`` points only if
    there are no other cells.
    """
    spark = visits.sparkSession
    routed = materialize(visits)
    query_keys = routed.drop("point", "cell", "radius")
    point_keys = placed.drop("point", "cell")
    bucket_counts = (
        routed.groupBy("cell").agg(ceil(F.count("*") / sizes.task_queries)).collect()
    )
    query_cols = query_keys.columns
    point_cols = point_keys.columns
    # The search costs far more than its input size suggests, so AQE must not coalesce these partitions.
    target_partitions = _TASKS_PER_SLOT * sum(
        num_buckets for _, num_buckets in bucket_counts
    )
    num_partitions = min(
        max(target_partitions, spark.sparkContext.defaultParallelism), _MAX_TASKS
    )

    def group_by_salted_cell(df: DataFrame, salt: Column) -> GroupedData:
        joined = df.join(
            broadcast(create_literal_df(spark, bucket_counts, "cell int, lanes int")),
            "cell",
        )
        return (
            joined.withColumn("lane", salt)
            .drop("lanes")
            .repartition(num_partitions, "cell", "lane")
            .groupBy("cell", "lane")
        )

    def search_cell(query_table: pa.Table, point_table: pa.Table) -> pa.Table:
        point_table = point_table.sort_by([(name, "ascending") for name in point_cols])
        local_tree = KdTree(
            _to_coordinate_matrix(point_table["point"], limits),
            limits,
            _min_leaf_size(count),
            least=count,
        )
        distances, indices = local_tree.nearest(
            _to_coordinate_matrix(query_table["point"], limits), count
        )
        query_idx, rank_idx = np.nonzero(
            np.isfinite(distances)
            & (distances <= query_table["radius"].to_numpy()[:, None])
        )
        sides = query_table.select(query_cols).take(query_idx), point_table.select(
            point_cols
        ).take(indices[query_idx, rank_idx])
        query_point = query_table["point"].take(
            pa.array(query_idx, mask=rank_idx != count - 1)
        )
        columns = [
            *sides[0].columns,
            *sides[1].columns,
            query_point,
            distances[query_idx, rank_idx],
        ]
        return pa.table(columns, [*query_cols, *point_cols, "point", "distance"])

    schema = (
        StructType([*query_keys.schema, *point_keys.schema, routed.schema["point"]])
        .toNullable()
        .add("distance", "double")
    )
    query_groups = group_by_salted_cell(routed, pmod(F.hash(*query_cols), col("lanes")))
    return query_groups.cogroup(
        group_by_salted_cell(placed, expr("explode(sequence(0, lanes - 1))"))
    ).applyInArrow(search_cell, schema)


def _min_leaf_size(count: int) -> int:
    return max(_SAMPLE_PER_CELL, 2 * count)


def _assign_cells(points: DataFrame, tree: KdTree) -> DataFrame:
    tree_bc = points.sparkSession.sparkContext.broadcast(tree)

    @arrow_udf("int")
    def find_cell(values: pa.Array) -> pa.Array:
        return pa.array(
            tree_bc.value.leaves_of(
                _to_coordinate_matrix(values, tree_bc.value.limits)
            ),
            pa.int32(),
        )

    return points.withColumn("cell", find_cell("point"))


def _to_cells_in_reach(queries: DataFrame, tree: KdTree, count: int) -> DataFrame:
    """Replicate each query to every non-home cell within its ``radius``, which is first tightened using the sample."""
    tree_bc = queries.sparkSession.sparkContext.broadcast(tree)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = _to_coordinate_matrix(batch["point"], tree_bc.value.limits)
            radii = np.minimum(
                batch["radius"].to_numpy(),
                tree_bc.value.nearest(coordinates, count)[0][:, -1],
            )
            tightened = batch.set_column(
                batch.schema.get_field_index("radius"), "radius", pa.array(radii)
            )
            home_cells = tree_bc.value.leaves_of(coordinates)
            for leaf, query_idx in tree_bc.value.leaves_within(coordinates, radii):
                if len(rows := query_idx[home_cells[query_idx] != leaf]):
                    yield tightened.take(rows).append_column(
                        "cell", pa.array(np.full(len(rows), leaf, np.int32))
                    )

    return queries.mapInArrow(
        route_queries, StructType(list(queries.schema)).add("cell", "integer")
    )


def _to_coordinate_matrix(
    points: pa.Array | pa.ChunkedArray, limits: Sequence[float]
) -> np.ndarray:
    return np.asarray(pc.list_flatten(points), float).reshape(-1, len(limits))
