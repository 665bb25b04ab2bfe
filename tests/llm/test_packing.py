"""Tests for best-two-fit bin packing."""

import math
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from cardsift.llm.jobs import PACKING_TOKENIZER
from cardsift.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from cardsift.llm.tokenizer import tokenizer_path
from cardsift.llm.two_fit import plan_bins
from tests.llm.corpus import documents, edge_case_rows, prose, token_ids, unpacked


def planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    return [
        sorted(items.elements())
        for items, count in plan_bins(Counter(lengths), capacity)
        for _ in range(count)
    ]


def reference_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        if pairs := [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]:
            pair = max(pairs, key=lambda candidate: (sum(candidate), min(candidate)))
            remaining = sorted(
                (
                    Counter(remaining) - Counter(pair) + Counter([current_bin.pop()])
                ).elements(),
                reverse=True,
            )
            current_bin += pair
        bins.append(sorted(current_bin))
    return bins


@given(st.lists(st.integers(1, 24), max_size=60))
def test_histogram_plan_matches_item_by_item_packing(lengths):
    assert planned_bins(lengths, 24) == reference_bins(lengths, 24)


def test_two_for_one_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@pytest.mark.usefixtures("as_if_huge")
def test_packs_every_token_once_and_splits_only_long_documents(spark):
    rows = [
        *((doc_id, prose(doc_id, 1 + doc_id)) for doc_id in range(150)),
        *edge_case_rows(),
    ]
    capacity = 256
    chunks_df = split_into_chunks(
        documents(spark, rows, ["piece", "length"]),
        tokenizer_path(PACKING_TOKENIZER),
        capacity,
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "'extra' AS rank", "'extra' AS Offset"), capacity
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(PACKING_TOKENIZER, text)
        starts = range(0, len(ids), capacity)
        expected.update(
            (doc_id, index, start, *ids[start : start + capacity])
            for index, start in enumerate(starts)
        )
    actual = (
        (*row[:3], *sequences[row.sequence_id][row.offset : row.offset + row.length])
        for row in packed_rows
    )
    assert Counter(actual) == expected and {row.rank for row in packed_rows} == {
        "extra"
    }
    n_tokens = sum(row.length for row in packed_rows)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= math.ceil(n_tokens / capacity) + 2
    )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_chunk_length_is_ranked_across_partitions(spark):
    chunks_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id % 2 = 0, 7, 1 + id % 50) AS length"
    )
    partition_counts = (
        pack_chunks(chunks_df, 64).groupBy(spark_partition_id()).count().collect()
    )
    assert max(count for _, count in partition_counts) < 6_000 / 3


@pytest.mark.usefixtures("as_if_huge")
def test_chunks_with_null_doc_ids_are_ranked_across_partitions_with_unique_positions(
    spark,
):
    chunks_df = spark.range(6_000).selectExpr(
        "if(id % 3 = 0, id, NULL) AS doc_id", "0 AS piece", "8L AS length"
    )
    packed_df = pack_chunks(chunks_df.withColumn("_metadata", lit(1)), 64).withColumn(
        "task", spark_partition_id()
    )
    packed_rows = packed_df.collect()
    assert max(Counter(row.task for row in packed_rows).values()) < 6_000 / 3
    assert sorted(64 * row.sequence_id + row.offset for row in packed_rows) == list(
        range(0, 48_000, 8)
    )


def test_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert (
        pack_chunks(
            split_into_chunks(
                documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(spark.sql("SELECT 1L AS doc_id, 0 AS piece, 9L AS length"), 8)
