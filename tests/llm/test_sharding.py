"""Tests for range sharding with sampled split points."""

from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, length, lit, substring

from cardsift.llm import sharding
from cardsift.llm.sharding import ShardLayout, assign_shards, write_shards
from tests.llm.corpus import documents, edge_case_rows
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("jvm_only")


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_ranges_despite_key_skew(spark):
    records_df = spark.range(30_000, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 = 0, 500, id DIV 4) AS key",
        "if(id > 29000, 400, 1 + id % 40) AS bytes",
    )
    assigned_rows, repartitioned_rows = (
        assign_shards(df, col("key"), col("bytes"), col("id"), ShardLayout(7)).collect()
        for df in (records_df, records_df.repartition(3))
    )
    shards = group_by_shard(assigned_rows)
    shard_sizes = [sum(row.bytes for row in rows) for rows in shards.values()]

    assert sorted(assigned_rows) == sorted(repartitioned_rows) and [
        row.id for row in sorted(assigned_rows)
    ] == list(range(30_000))
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 7] * 7, rel=0.005)
    assert all(
        previous.key <= current.key
        for previous, current in pairwise(
            row for rows in shards.values() for row in rows
        )
    )
    split_keys = {shards[shard][-1].key for shard in range(6)} & {
        shards[shard + 1][0].key for shard in range(6)
    }
    assert {key for key in split_keys if key < 29_000 // 4} == {500}


def test_key_that_fits_in_one_shard_is_assigned_by_midpoint_without_splitting(spark):
    records_df = spark.range(3_000).selectExpr(
        "id", "bigint(sqrt(id) / 2) AS key", "1 + id % 7 AS bytes"
    )
    assigned_rows = assign_shards(
        records_df, col("key"), col("bytes"), col("id"), ShardLayout(9, tolerance=0)
    ).collect()
    key_sizes = [
        sum(row.bytes for row in assigned_rows if row.key == key) for key in range(28)
    ]
    midpoints = [sum(key_sizes[:key]) + size / 2 for key, size in enumerate(key_sizes)]
    assert {(row.key, row.shard) for row in assigned_rows} == set(
        enumerate(int(9 * midpoint / sum(key_sizes)) for midpoint in midpoints)
    )
    assert len(group_by_shard(assigned_rows)) == 9


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_with_null_ids_is_split_evenly(spark):
    column_exprs = (
        "if(id % 2 = 0, id, NULL) AS record",
        "if(id % 2 = 0, id, 3001) AS key",
        "10 AS bytes",
    )
    records_df = spark.range(6_000, numPartitions=3).selectExpr(*column_exprs)
    assigned_df = assign_shards(
        records_df, col("key"), col("bytes"), col("record"), ShardLayout(8)
    )
    assert collect_sorted_rows(
        assigned_df.select(records_df.columns)
    ) == collect_sorted_rows(records_df)
    assert [
        len(rows) for rows in group_by_shard(assigned_df.collect()).values()
    ] == pytest.approx([750] * 8, abs=4)


def test_range_count_is_bounded_regardless_of_table_size(spark, monkeypatch):
    original_measure = sharding._measure
    captured_stats = []
    monkeypatch.setattr(
        sharding,
        "_measure",
        lambda ranged_df: captured_stats.append(original_measure(ranged_df))
        or captured_stats[-1],
    )
    layout = ShardLayout(2, tolerance=0.05, min_ranges=4, max_ranges=50)
    assign_shards(spark.range(20_000), col("id"), lit(1 << 40), col("id"), layout)
    assert max(map(len, captured_stats)) < 5 * layout.max_ranges


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs_df = documents(
        spark, edge_case_rows(), ["range", "place", "row", "a``b.c", "Shard"]
    )
    assigned_df = assign_shards(
        docs_df, substring("text", 1, 9), length("text"), col("doc_id"), ShardLayout(40)
    )
    stored_df = write_shards(assigned_df, f"{tmp_path}/shards")

    assert stored_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert collect_sorted_rows(stored_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("Shard")
    )
    shards = group_by_shard(stored_df.collect())
    assert set(shards) <= set(range(40)) and shards[0][0].text is None


def test_empty_input_produces_no_shards(spark, tmp_path):
    assigned_df = assign_shards(
        documents(spark, []), col("doc_id"), lit(1), col("doc_id"), ShardLayout(3)
    )
    assert write_shards(assigned_df, f"{tmp_path}/shards").collect() == []
