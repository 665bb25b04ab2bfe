"""Random-access storage of a corpus as one token id stream, compressed in patched frame-of-reference blocks.

The stream is split into segments at document boundaries. Segments are written with Spark's Parquet writer, so a store
works on any file system and retried tasks leave no partial output::

    <path>/segments   part, offset (id offset within the part), n_ids, doc_ids, lengths, block_starts, blocks
    <path>/parts      part, part_start (id offset within the stream); written last as the completion marker

``block_starts`` indexes the blocks. See ``cardsift.llm.block_codec`` for their binary format.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from cardsift.llm.block_codec import IDS_PER_BLOCK, decode_blocks, encode_blocks
from cardsift.llm.frames import small_batches, text_or_empty
from cardsift.llm.tokenizer import to_binary_column, split_by_size, make_shared_encoder

_SEGMENTS_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<int>, blocks binary"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    end_id: int = 0,
    percentile: float = 85,
    segment_ids: int = 1 << 18,
) -> None:
    """Tokenize ``text`` and write a new store in ascending ``doc_id`` order, appending ``end_id`` to each document.

    Each block's bit width is chosen to fit ``percentile`` percent of its ids. A null or empty text is stored as just
    ``end_id``, and a very long text produces an oversized segment. Null document ids sort first, and ties are broken by
    a hash of the text. Duplicate rows are all written, and large numbers of them are spread across tasks. Other columns
    are ignored, and empty input produces an empty store. Fails if the store already exists.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    encode = make_shared_encoder(spark, tokenizer_file, end_id)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_written = 0
        for batch, ids, offsets in encode(batches):
            for start, end in split_by_size(np.diff(offsets), segment_ids):
                blocks, block_starts = encode_blocks(
                    ids[offsets[start] : offsets[end]], percentile
                )
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "offset": [ids_written + offsets[start]],
                        "n_ids": [offsets[end] - offsets[start]],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, end - start], batch["doc_id"][start:end]
                        ),
                        "lengths": [np.diff(offsets[start : end + 1])],
                        "block_starts": [block_starts.astype(np.int32)],
                        "blocks": [blocks],
                    }
                )
            ids_written += len(ids)

    # Order among duplicate rows is irrelevant, so the input partition id serves as a salt to spread them across tasks.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts_df = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    texts_df = texts_df.withColumn("origin", spark_partition_id())
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    writer = sorted_df.mapInArrow(build_segments, _SEGMENTS_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    with small_batches(spark):
        writer.parquet(f"{path}/segments", compression="none")

    # There is one row per partition, so the unpartitioned window stays small regardless of corpus size.
    part_sizes_df = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    part_sizes_df.selectExpr(
        "part", "sum(n_ids) OVER (ORDER BY part) - n_ids AS part_start"
    ).write.parquet(f"{path}/parts")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start`` (its stream offset), ``n_tokens`` and ``ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            ids = decode_blocks(
                segment["blocks"].as_buffer(), segment["block_starts"].values.to_numpy()
            )
            offsets = np.append(0, np.cumsum(segment["lengths"].values.to_numpy()))
            yield pa.record_batch(
                {
                    "doc_id": segment["doc_ids"].values,
                    "start": segment["start"].as_py() + offsets[:-1],
                    "n_tokens": segment["lengths"].values,
                    "ids": to_binary_column(ids, offsets),
                }
            )

    return _read_segments(spark, path).mapInArrow(
        decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_id_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the stream range ``[start, stop)`` as rows of ``start`` and ``ids``, decoding only overlapping blocks."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            segment_start = segment["start"].as_py()
            local_start = max(start - segment_start, 0)
            local_stop = min(stop - segment_start, segment["n_ids"].as_py())
            block_starts = segment["block_starts"].values[
                local_start // IDS_PER_BLOCK : (local_stop - 1) // IDS_PER_BLOCK + 1
            ]
            ids = decode_blocks(segment["blocks"].as_buffer(), block_starts.to_numpy())[
                local_start % IDS_PER_BLOCK :
            ][: local_stop - local_start]
            yield pa.record_batch(
                {"start": [segment_start + local_start], "ids": [ids.tobytes()]}
            )

    # The predicate on part is pushed down to the scan, which skips the files of all other parts.
    part_bound_exprs = (
        f"coalesce(max(part) FILTER (WHERE part_start <= {position}), 0)"
        for position in (start, stop)
    )
    candidates_df = _read_segments(spark, path).filter(
        col("part").between(*_parts(spark, path).selectExpr(*part_bound_exprs).first())
    )
    overlapping_df = candidates_df.filter(
        f"greatest(start, {start}) < least(start + n_ids, {stop})"
    )
    return overlapping_df.mapInArrow(decode_range, "start bigint, ids binary")


def _parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("part int, part_start bigint").parquet(f"{path}/parts")


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segments_df = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .join(broadcast(_parts(spark, path)), "part")
    )
    return segments_df.withColumn("start", col("part_start") + col("offset"))
