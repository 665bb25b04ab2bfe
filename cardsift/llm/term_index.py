"""Term frequencies by single-pass in-memory indexing (Heinz and Zobel, 2003).

Each task buffers postings in a block and spills the full block as a run, which is sorted by term, hash-partitioned into
shards and split into pages. The runs of each shard are then combined by a k-way merge whose heap holds one page per
run. A merge reads runs from at most ``fan_in`` tasks. Larger inputs are merged in multiple passes, each producing fewer
runs and more shards, so the work per merge is independent of corpus size.

Postings are aggregated per document group, so a hot term, source or duplicate group yields only one posting per block.
"""

import heapq
import math
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from cardsift.llm.frames import (
    BATCH_BYTES,
    small_batches,
    repartition_if_small,
    text_or_empty,
)
from cardsift.llm.tokenizer import flatten, to_binary_column, split_by_size
from cardsift.sources.scratch import materialize

# A term is a sequence of ASCII letters (lowercased) and non-ASCII characters (left unchanged).
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
_TERM_BYTE_MASK = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
# An index key is term + delimiter + language. The delimiter never occurs in a term.
_KEY_DELIMITER = b"\0"

_POSTING_DTYPE = np.dtype([("group", "<i8"), ("count", "<i8"), ("documents", "<i8")])
_PAGE_SCHEMA = (
    "run int, shard int, first binary, keys array<binary>, postings array<binary>"
)
_FREQUENCIES_SCHEMA = "lang binary, term binary, documents bigint, total bigint, groups array<bigint>, counts array<bigint>"


@dataclass(frozen=True)
class IndexMemoryLimits:
    """Memory limits for indexing. They do not affect the results.

    Attributes:
        block_bytes: Bytes of postings a task buffers before spilling.
        page_bytes: Bytes of postings per page of a run.
        fan_in: Maximum number of tasks whose runs are combined in one merge.
        shards: Number of hash shards in the initial runs.
    """

    block_bytes: int = 48 << 20
    page_bytes: int = 128 << 10
    fan_in: int = 128
    shards: int = 256


class _PostingLists(NamedTuple):
    """Sorted distinct keys, where key ``i`` has ``postings[offsets[i] : offsets[i + 1]]``, one posting per group."""

    keys: pa.Array
    postings: np.ndarray
    offsets: np.ndarray


def compute_term_frequencies(
    documents: DataFrame,
    group: Column,
    min_documents: int = 1,
    memory: IndexMemoryLimits = IndexMemoryLimits(),
) -> DataFrame:
    """Return a materialized table with one row per ``lang`` and ``term`` found in at least ``min_documents`` documents.

    Each row has the document frequency (``documents``), the number of occurrences (``total``), the values of the
    integer ``group`` column in which the term occurs (``groups``) and its occurrences per group (``counts``). Null
    texts and languages are treated as empty strings, and duplicate rows are counted separately.
    """
    terminated_text = concat(text_or_empty(), lit(" ")).cast("binary").alias("text")
    input_df = documents.select(
        terminated_text,
        text_or_empty("lang").cast("binary").alias("lang"),
        group.alias("group"),
    )
    with small_batches(documents.sparkSession):
        pages_df = materialize(
            repartition_if_small(input_df).mapInArrow(
                partial(_build_sorted_runs, memory), _PAGE_SCHEMA
            )
        )
        num_runs, shards = (
            pages_df.selectExpr("coalesce(max(run), 0) + 1").first()[0],
            memory.shards,
        )
        while num_runs > memory.fan_in:
            num_runs = math.ceil(num_runs / memory.fan_in)
            shards *= min(num_runs, memory.fan_in)
            pages_df = materialize(
                _partition_for_merge(pages_df, memory).mapInArrow(
                    partial(_merge_to_runs, memory, shards), _PAGE_SCHEMA
                )
            )
        merged_df = _partition_for_merge(pages_df, memory).mapInArrow(
            partial(_merge_to_frequencies, min_documents), _FREQUENCIES_SCHEMA
        )
        return materialize(
            merged_df.withColumns(
                {name: col(name).cast("string") for name in ("lang", "term")}
            )
        )


def _partition_for_merge(pages_df: DataFrame, memory: IndexMemoryLimits) -> DataFrame:
    """Assign pages to their output run, repartition by run and shard, and sort each merge's pages by first key."""
    assigned_df = pages_df.withColumn("run", expr(f"int(run DIV {memory.fan_in})"))
    return assigned_df.repartition("run", "shard").sortWithinPartitions(
        "run", "shard", "first"
    )


def _build_sorted_runs(
    memory: IndexMemoryLimits, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, memory.block_bytes):
        keys = block["key"].combine_chunks().dictionary_encode()
        order = pc.sort_indices(keys.dictionary).to_numpy()
        posting_lists = _aggregate_postings(
            keys.dictionary.take(order),
            np.argsort(order)[keys.indices.to_numpy()],
            block,
        )
        yield _serialize_pages(
            posting_lists,
            TaskContext.get().partitionId(),
            memory.shards,
            memory.page_bytes,
        )
    pa.default_memory_pool().release_unused()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    block, buffered_bytes = [], 0
    for batch in batches:
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
        ):
            block.append(_build_postings(batch[start:end]))
            buffered_bytes += block[-1].nbytes if len(block[-1]) else 0
            if buffered_bytes >= block_bytes:
                yield pa.concat_tables(block)
                block, buffered_bytes = [], 0
    if buffered_bytes:
        yield pa.concat_tables(block)


def _build_postings(batch: pa.RecordBatch) -> pa.Table:
    """Build a ``key`` and posting for each term and group in the batch. Every text must end with a separator."""
    batch = batch.sort_by([("lang", "ascending"), ("group", "ascending")])
    data, text_offsets = flatten(batch["text"])
    text = data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(text.translate(_TERM_BYTE_MASK), bool), prepend=False)
    )
    term_starts = boundaries[::2]
    term_bytes = np.frombuffer(text.translate(_LOWERCASE_TABLE, _SEPARATORS), np.uint8)
    terms = to_binary_column(
        term_bytes,
        np.cumulative_sum(boundaries[1::2] - term_starts, include_initial=True),
    ).dictionary_encode()
    row_numbers = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(term_starts, text_offsets))
    )
    term_row_pairs, counts = np.unique_counts(
        terms.indices.to_numpy().astype(np.int64) << 32 | row_numbers
    )

    term_ids = term_row_pairs >> 32
    row_ids = term_row_pairs & 0xFFFFFFFF
    groups = batch["group"].to_numpy()
    lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
    group_starts = _find_group_starts(term_ids, groups[row_ids], lang_ids[row_ids])
    keys = pc.binary_join_element_wise(
        terms.dictionary.take(term_ids[group_starts]),
        batch["lang"].take(row_ids[group_starts]),
        _KEY_DELIMITER,
    )
    values = (
        groups[row_ids[group_starts]],
        np.add.reduceat(counts, group_starts),
        np.diff(group_starts, append=len(term_row_pairs)),
    )
    return pa.table([keys, *values], ["key", *_POSTING_DTYPE.names])


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def _aggregate_postings(
    keys: pa.Array, key_indices: np.ndarray, postings: pa.Table | np.ndarray
) -> _PostingLists:
    """Sum postings by key and group. ``key_indices`` maps each posting to its position in ``keys``."""
    group, *metrics = (np.asarray(postings[name]) for name in _POSTING_DTYPE.names)
    composite_keys = (
        key_indices << 32 | pa.array(group).dictionary_encode().indices.to_numpy()
    )
    order = np.argsort(composite_keys)
    group_starts = _find_group_starts(composite_keys[order])
    sums = [np.add.reduceat(metric[order], group_starts) for metric in metrics]
    offsets = np.searchsorted(
        key_indices[order[group_starts]], np.arange(len(keys) + 1)
    )
    return _PostingLists(
        keys,
        np.rec.fromarrays([group[order[group_starts]], *sums], dtype=_POSTING_DTYPE),
        offsets,
    )


def _serialize_pages(
    posting_lists: _PostingLists, run: int, shards: int, page_bytes: int
) -> pa.RecordBatch:
    """Serialize posting lists as ``_PAGE_SCHEMA`` rows, preserving key order within each shard."""
    shard_ids = (
        np.fromiter(
            map(zlib.crc32, _values(posting_lists.keys)),
            np.int64,
            len(posting_lists.keys),
        )
        % shards
    )
    order = np.argsort(shard_ids, kind="stable")
    keys = posting_lists.keys.take(order)
    postings = to_binary_column(posting_lists.postings, posting_lists.offsets).take(
        order
    )
    sizes = pc.binary_length(keys).to_numpy() + pc.binary_length(postings).to_numpy()
    page_starts = _find_group_starts(shard_ids[order], np.cumsum(sizes) // page_bytes)
    list_columns = (
        pa.ListArray.from_arrays(np.append(page_starts, len(keys)), values)
        for values in (keys, postings)
    )
    header_columns = (
        np.full(len(page_starts), run, np.int32),
        shard_ids[order[page_starts]].astype(np.int32),
        keys.take(page_starts),
    )
    return pa.record_batch(
        [*header_columns, *list_columns], ["run", "shard", "first", "keys", "postings"]
    )


def _merges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _PostingLists]]:
    """Merge a task's pages by run and shard, yielding the run and its posting lists in chunks of a few megabytes."""
    pages = chain.from_iterable(
        zip(
            batch["run"].to_pylist(),
            batch["shard"].to_pylist(),
            batch["keys"],
            batch["postings"],
            strict=True,
        )
        for batch in batches
    )
    for (run, _), shard_pages in groupby(pages, itemgetter(0, 1)):
        keys, encoded_lists, buffered_bytes = [], [], 0
        page_iterators = (
            zip(_values(page[2].values), _values(page[3].values), strict=True)
            for page in shard_pages
        )
        for key, key_entries in groupby(heap_merge(page_iterators), itemgetter(0)):
            keys.append(key)
            encoded_lists.append(b"".join([postings for _, postings in key_entries]))
            buffered_bytes += len(key) + len(encoded_lists[-1])
            if buffered_bytes >= BATCH_BYTES:
                yield run, _decode_posting_lists(keys, encoded_lists)
                keys, encoded_lists, buffered_bytes = [], [], 0
        if keys:
            yield run, _decode_posting_lists(keys, encoded_lists)


def heap_merge(
    pages: Iterable[Iterator[tuple[bytes, bytes]]],
) -> Iterator[tuple[bytes, bytes]]:
    """Yield key-value pairs in key order from sorted, non-empty pages, which must be ordered by their first key.

    A page is pushed only after all smaller keys have been popped, so the heap holds at most one page per run.
    """
    heap = []

    def pop_entries_below(limit: bytes | None) -> Iterator[tuple[bytes, bytes]]:
        while heap and (limit is None or heap[0][0] < limit):
            _, page_index, entry, page = heap[0]
            yield entry
            if entry := next(page, None):
                heapq.heapreplace(heap, (entry[0], page_index, entry, page))
            else:
                heapq.heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from pop_entries_below(first_entry[0])
        heapq.heappush(heap, (first_entry[0], page_index, first_entry, page))
    yield from pop_entries_below(None)


def _decode_posting_lists(
    keys: list[bytes], encoded_lists: list[bytes]
) -> _PostingLists:
    postings, offsets = flatten(
        pa.array(encoded_lists, pa.large_binary()), _POSTING_DTYPE
    )
    return _aggregate_postings(
        pa.array(keys, pa.binary()),
        np.repeat(np.arange(len(keys)), np.diff(offsets)),
        postings,
    )


def _merge_to_runs(
    memory: IndexMemoryLimits, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_pages(posting_lists, run, shards, memory.page_bytes)
        for run, posting_lists in _merges(batches)
    )


def _merge_to_frequencies(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, (keys, postings, offsets) in _merges(batches):
        key_parts = pc.split_pattern(keys, _KEY_DELIMITER, max_splits=1)
        frequencies = {
            "lang": pc.list_element(key_parts, 1),
            "term": pc.list_element(key_parts, 0),
            "documents": np.add.reduceat(postings["documents"], offsets[:-1]),
            "total": np.add.reduceat(postings["count"], offsets[:-1]),
            "groups": pa.ListArray.from_arrays(offsets, postings["group"]),
            "counts": pa.ListArray.from_arrays(offsets, postings["count"]),
        }
        yield pa.record_batch(frequencies).filter(
            frequencies["documents"] >= min_documents
        )


def _values(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)
