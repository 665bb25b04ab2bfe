"""Prune hot LSH buckets, in which many documents are similar without being near-duplicates.

Documents that share a long passage or a template hash to the same buckets, and comparing all pairs would take
quadratic time. A single aggregation splits a node's shingles into ``own`` (found in no other component) and ``shared``.
Its similarity to a node in another component is then at most ``shared / (shared + own + other_own)``. Therefore:

- A node that stays below the threshold even when ``other_own`` is zero has no edges.
- A node is a leader (``leads``) if it could reach the threshold when ``other_own`` equals ``own``. The endpoint of an
  edge with fewer own shingles is always a leader, so non-leaders never need to be compared with each other.

Both bounds are exact, so no edge is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    count,
    count_if,
    explode_outer,
    expr,
    isnull,
)

from cardsift.llm.frames import join_lookup, small_batches
from cardsift.sources.scratch import materialize


def split_hot_buckets(
    members: DataFrame, max_probes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the materialized ``members`` into those of regular buckets and those of hot buckets (``None`` if none).

    A bucket is hot if it has more than ``max_probes`` probe nodes, that is, members whose ``visits`` is true.
    """
    bucket_flags = members.groupBy("bucket").agg(
        (count_if("visits") > max_probes).alias("crowded")
    )
    hot_buckets = materialize(bucket_flags.filter("crowded"))
    if hot_buckets.isEmpty():
        return members, None
    flagged_members = join_lookup(members, hot_buckets, "bucket", "node")
    return flagged_members.filter("crowded IS NULL"), flagged_members.filter("crowded")


def prune_bucket_members(
    members: DataFrame, components: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Prune ``members`` (``bucket``, ``node``, ``visits``), reduce their probe nodes and add the current ``component``.

    Both before and after pruning, ``visits`` is true for at least one endpoint of every cross-component edge in a
    bucket. ``components`` and ``shingle_sets`` provide each node's ``component`` and ``shingles``.
    """
    nodes = (
        members.select("node")
        .distinct()
        .join(components.select("node", "component"), "node")
    )
    with_overlap = join_lookup(
        members.drop("component"),
        _count_shingle_overlap(materialize(nodes), shingle_sets),
        "node",
        "bucket",
    )
    candidates = with_overlap.filter(f"100 * shared >= {percent} * (shared + own)")
    candidates = candidates.withColumn(
        "leads", expr(f"100 * shared >= {percent} * (shared + 2 * own)")
    )
    bucket_strategy = candidates.groupBy("bucket").agg(
        expr("count_if(leads) < count_if(visits) AS fewer_lead")
    )
    with_strategy = join_lookup(
        candidates, materialize(bucket_strategy), "bucket", "node"
    )
    return with_strategy.withColumn("visits", expr("if(fewer_lead, leads, visits)"))


def _count_shingle_overlap(nodes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Count each node's shingles that do (``shared``) and do not (``own``) occur in another component of ``nodes``."""

    @arrow_udf("array<bigint>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(value.as_buffer(), np.int64) for value in packed],
            pa.list_(pa.int64()),
        )

    node_sets = join_lookup(shingle_sets, nodes, "node", "node").filter(
        "component IS NOT NULL"
    )
    shingles = node_sets.select(
        "node", "component", explode_outer(unpack("shingles")).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) != max(component) AS is_shared")
    )
    with small_batches(nodes.sparkSession):
        flagged_shingles = join_lookup(
            shingles, materialize(shingle_flags.filter("is_shared")), "shingle", "node"
        )
        counts = count("is_shared").alias("shared"), count_if(
            isnull("is_shared")
        ).alias("own")
        return materialize(flagged_shingles.groupBy("node", "component").agg(*counts))
