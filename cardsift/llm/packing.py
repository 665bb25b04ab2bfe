"""Pack tokenized documents into as few training sequences as possible, splitting only documents that do not fit.

Spark computes a histogram of chunk lengths, best-two-fit builds a bin-packing plan from it, and each chunk is assigned a
slot by its rank among chunks of the same length. The corpus is therefore packed globally, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsift.llm.frames import (
    small_batches,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.tokenizer import to_binary_column, make_shared_encoder
from cardsift.llm.two_fit import plan_bins
from cardsift.operators.rows import collect_summary, create_literal_df
from cardsift.operators.skew import estimate_hot_keys
from cardsift.sources.scratch import materialize

# Chunks are ranked in about this many equal-sized salt buckets, so a frequent length is spread over many tasks.
RANKING_SALT_BUCKETS = 16_384


def split_into_chunks(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return chunks as ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` tokens are split, into full chunks and a remainder. A null or empty text
    yields just ``end_id``. Null and duplicate document ids are preserved, and each row gets its own chunks. Other
    columns are ignored.
    """
    encode = make_shared_encoder(documents.sparkSession, tokenizer_file, end_id)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in encode(batches):
            chunk_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            chunk_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
            )
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(chunk_offsets),
                    "ids": to_binary_column(token_ids, chunk_offsets),
                }
            )

    texts = repartition_if_small(
        documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and an ``offset`` within that sequence.

    The input needs ``doc_id``, ``piece`` and ``length``. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are replaced. Every row gets its own slot, including rows with null or
    duplicate ids. Rows that tie on all three columns may swap slots between runs, and a large group of them is spread
    over many tasks. Empty input returns no rows. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    with small_batches(chunks.sparkSession):
        chunks = materialize(chunks, "zstd")
    length_counts = dict(
        collect_summary(chunks.groupBy("length").count(), "different lengths", capacity)
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")

    slot_schema = "length bigint, first_rank bigint, end_rank bigint, copies int, first_bin bigint, first_offset bigint"
    slots = create_literal_df(
        chunks.sparkSession, _expand_packing_plan(length_counts, capacity), slot_schema
    )
    placed = (
        _with_rank_per_length(
            wrap_rows(chunks, "doc_id", "piece", "length", _salt_hash(chunks)),
            length_counts,
        )
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn("sequence_id", expr("first_bin + (rank - first_rank) DIV copies"))
        .withColumn(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return unwrap_rows(placed, "sequence_id", "offset")


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its chunks."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _expand_packing_plan(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the plan as rows that each map a rank range of one length to a range of bins, ``copies`` chunks per bin."""
    next_rank, first_bin = Counter(), 0
    for pattern, n_bins in plan_bins(length_counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * copies, copies, first_bin, offset
            next_rank[length] += n_bins * copies
            offset += copies * length
        first_bin += n_bins


def _salt_hash(materialized_chunks: DataFrame) -> Column:
    """Return the hash that selects a chunk's salt bucket, from its key and, for hot keys, its row index in its file."""
    chunk_key = xxhash64("doc_id", "piece")
    row_index = when(
        chunk_key.isin(*estimate_hot_keys(materialized_chunks, chunk_key)),
        materialized_chunks.metadataColumn("_metadata")["row_index"],
    )
    return xxhash64("doc_id", "piece", row_index).alias("lot")


def _with_rank_per_length(
    chunks: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add ``rank``, contiguous from 0 per length, using at most ``RANKING_SALT_BUCKETS + len(length_counts)`` buckets."""
    total = sum(length_counts.values())
    buckets_per_length = (
        (length, -(-count * RANKING_SALT_BUCKETS // total))
        for length, count in length_counts.items()
    )
    bucket_counts = create_literal_df(
        chunks.sparkSession, buckets_per_length, "length bigint, lanes int"
    )
    salted = chunks.join(broadcast(bucket_counts), "length").withColumn(
        "lane", pmod("lot", "lanes")
    )
    offset_rows, next_rank = [], Counter()
    for length, salt, count in sorted(
        salted.groupBy("length", "lane").count().collect()
    ):
        offset_rows.append((length, salt, next_rank[length]))
        next_rank[length] += count
    bucket_offsets = create_literal_df(
        chunks.sparkSession, offset_rows, "length bigint, lane bigint, before bigint"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    return salted.join(broadcast(bucket_offsets), ["length", "lane"]).withColumn(
        "rank", col("before") + rank_in_bucket - 1
    )
