"""Align two tokenizations of the same text, to transfer labels, logits or embeddings between tokenizers.

A is a byte-level tokenizer and B is a SentencePiece model. Both encode the text with one space prepended. Two tokens
are *linked* if their byte ranges overlap, and the token boundaries shared by both sides split the text into *groups*.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id

from cardsift.llm.frames import (
    join_lookup,
    cache_per_worker,
    small_batches,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.lockstep import merge_in_lockstep
from cardsift.llm.tokenizer import ID_DTYPE, flatten, to_binary_column, split_by_size
from cardsift.llm.vocabularies import (
    Vocabulary,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)
from cardsift.sources.scratch import materialize

# A link is stored as its A id followed by its B id. Reading both as one int64 gives the packed id pair.
PAIR_DTYPE = np.dtype("<i8")
_PACKED_PAIR_SQL = "shiftleft(bigint(b_id), 32) + a_id"

# Maximum number of id pairs to broadcast (32 MB).
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "groups": "string",
    "links": "binary",
}
# Alignment needs roughly 50 times as much memory as the input text.
_BATCH_TEXT_BYTES = 1 << 20
_MAX_BUFFERED_PAIRS = 1 << 21
# Separator after an id in ``groups``, by what comes next: a same-side id, the B side, the next group, or the end.
_SEPARATORS = (",", "|", ";", "")
_BEFORE_B, _BEFORE_GROUP, _AT_END = 1, 2, 3


def align_tokens(documents_df: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Add ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` for each ``text``, without a shuffle.

    ``groups`` formats the ids as ``a1,a2|b1;a3|b2,b3``. ``links`` holds each link's A id and B id in text order, and
    can be decoded with ``numpy.frombuffer(links, "<u4").reshape(-1, 2)``.

    A text gets zero counts and empty values if it is null or empty, or if it does not round-trip through both
    tokenizers (e.g. it contains a literal U+2581). Long texts are not truncated, special-token strings are treated as
    plain text, and duplicate rows are preserved. Empty input gives empty output. Other columns are passed through
    unless they share a name with an output column.
    """
    tokenizer_definitions = (
        Path(a_file).read_text(encoding="utf-8"),
        Path(b_file).read_bytes(),
    )
    get_aligner = cache_per_worker(
        documents_df.sparkSession, _Aligner, *tokenizer_definitions
    )

    @arrow_udf(", ".join(map(" ".join, _ALIGNMENT_FIELDS.items())))
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in split_by_size(
                pc.binary_length(texts).to_numpy(), _BATCH_TEXT_BYTES
            ):
                yield get_aligner().align(texts[start:end])
        pa.default_memory_pool().release_unused()

    aligned_df = wrap_rows(
        repartition_if_small(documents_df), align(text_or_empty()).alias("alignment")
    )
    return unwrap_rows(aligned_df.select("row", "alignment.*"), *_ALIGNMENT_FIELDS)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the links per ``a_id`` and ``b_id``. ``is_best`` marks the pairs with the highest ``count`` per B id.

    Links are pre-aggregated within each task, so even a very frequent pair shuffles only a few rows per task.
    """
    partial_counts_df = aligned_df.select("links").mapInArrow(
        _count_partition_pairs, "pair bigint, count bigint"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(expr("sum(count) AS count"))
    unpacked_df = counts_df.selectExpr(
        "int(pair & 4294967295L) AS a_id", "int(shiftright(pair, 32)) AS b_id", "count"
    )
    return unpacked_df.selectExpr(
        "*", "count = max(count) OVER (PARTITION BY b_id) AS is_best"
    )


def with_link_support(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Add ``n_best``, the number of a row's ``links`` that are best, and ``count_sum``, their total corpus frequency.

    ``count_sum`` covers all of the row's links, and duplicate rows are each counted. The input is materialized once,
    so drop unneeded columns first. Pairs that account for more than ``1 / max_broadcast_pairs`` of all links are
    broadcast; there can be at most ``max_broadcast_pairs`` of them. Any remaining links go through a shuffle join,
    which then has no hot keys.
    """
    spark = aligned_df.sparkSession
    with small_batches(spark):
        materialized_df = materialize(
            wrap_rows(aligned_df, monotonically_increasing_id().alias("number")), "zstd"
        )
        links_df = materialized_df.select("number", "row.links")
        counts_df = materialize(
            count_pairs(links_df).selectExpr(
                f"{_PACKED_PAIR_SQL} AS pair", "count", "is_best"
            )
        )
        n_pairs, n_links = counts_df.selectExpr("count(1)", "sum(count)").first()
        can_broadcast_all = n_pairs <= max_broadcast_pairs
        frequent_df = (
            counts_df
            if can_broadcast_all
            else counts_df.where(col("count") > n_links // max_broadcast_pairs)
        )
        get_pair_table = cache_per_worker(spark, _PairTable, frequent_df.toArrow())
        schema = "number bigint, n_best bigint, count_sum bigint, rare array<bigint>"
        support_df = materialize(
            links_df.mapInArrow(
                lambda batches: map(get_pair_table().support, batches), schema
            )
        )
    if not can_broadcast_all:
        rare_df = support_df.selectExpr("number", "explode(rare) AS pair").join(
            counts_df, "pair"
        )
        partials_df = support_df.drop("rare").union(
            rare_df.selectExpr("number", "bigint(is_best)", "count")
        )
        support_df = materialize(
            partials_df.groupBy("number").agg(
                *(F.sum(name).alias(name) for name in partials_df.columns[1:])
            )
        )
    return unwrap_rows(
        join_lookup(materialized_df, support_df.drop("rare"), "number", "number"),
        "n_best",
        "count_sum",
    )


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, their end byte offsets, and document offsets into ``ids``."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class _Aligner:
    """Per-worker aligner that holds both tokenizers."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._sides = load_byte_level_vocabulary(
            a_definition
        ), load_sentencepiece_vocabulary(b_model)
        token_ids = range(max(len(vocabulary.spellings) for vocabulary in self._sides))
        self._numerals = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in token_ids
                for separator in _SEPARATORS
            ],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``_ALIGNMENT_FIELDS`` for each text."""
        texts = texts.cast(pa.string())
        prefixed_texts = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        (a, a_round_trips), (b, b_round_trips) = (
            _tokenize(vocabulary, prefixed_texts) for vocabulary in self._sides
        )
        if (round_trips := pc.and_(a_round_trips, b_round_trips)).false_count:
            return self.align(pc.if_else(round_trips, texts, ""))

        links = merge_in_lockstep(a.ends, b.ends, a.offsets)
        link_offsets = np.searchsorted(links.a, a.offsets)
        boundaries = np.flatnonzero(links.is_cut)
        a_stops = links.a[boundaries] + 1
        b_stops = links.b[boundaries] + 1
        pairs = (
            np.stack([a.ids[links.a], b.ids[links.b]], axis=1, dtype=ID_DTYPE)
            .ravel()
            .view(PAIR_DTYPE)
        )
        sizes = map(
            np.diff,
            (
                a.offsets,
                b.offsets,
                np.searchsorted(boundaries, link_offsets),
                link_offsets,
            ),
        )
        columns = [
            *sizes,
            self._groups(a, b, a_stops, b_stops),
            to_binary_column(pairs, link_offsets),
        ]
        return pa.StructArray.from_arrays(columns, list(_ALIGNMENT_FIELDS))

    def _groups(
        self, a: _TokenBatch, b: _TokenBatch, a_stops: np.ndarray, b_stops: np.ndarray
    ) -> pa.Array:
        """Format each document's ``groups`` string, given each side's cumulative token count at each group boundary."""
        side_sizes = np.diff(
            np.stack([a_stops, b_stops], axis=1), axis=0, prepend=0
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_stops)), side_sizes)
        lookup_indices = np.empty(len(is_a), ID_DTYPE)
        lookup_indices[np.flatnonzero(is_a)], lookup_indices[np.flatnonzero(~is_a)] = (
            a.ids,
            b.ids,
        )
        lookup_indices *= len(_SEPARATORS)
        group_ends = a_stops + b_stops - 1
        offsets = a.offsets + b.offsets
        lookup_indices[group_ends - side_sizes[1::2]] += _BEFORE_B
        lookup_indices[group_ends] += _BEFORE_GROUP
        lookup_indices[np.unique(offsets)[1:] - 1] += _AT_END - _BEFORE_GROUP
        text, starts = flatten(self._numerals.take(lookup_indices))
        return to_binary_column(text, starts[offsets]).view(pa.string())


def _tokenize(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[_TokenBatch, pa.BooleanArray]:
    """Return the tokens and a mask of the texts whose tokens decode back to the original bytes."""
    ids, offsets = vocabulary.encode(texts)
    decoded, starts = flatten(vocabulary.spellings.take(ids))
    return _TokenBatch(ids, starts[1:], offsets), pc.equal(
        to_binary_column(decoded, starts[offsets]), texts.view(pa.binary())
    )


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffered_counts = []

    def flush_counts() -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(buffered_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("count", "sum")])
        )
        buffered_counts.clear()
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    for batch in batches:
        buffered_counts.append(
            pa.table(
                list(np.unique_counts(flatten(batch["links"], PAIR_DTYPE)[0])),
                ["pair", "count"],
            )
        )
        if sum(map(len, buffered_counts)) >= _MAX_BUFFERED_PAIRS:
            yield from flush_counts()
    if buffered_counts:
        yield from flush_counts()


class _PairTable:
    """Per-worker hash table of frequent pairs. Each value column ends with a zero sentinel for lookup misses."""

    def __init__(self, counts: pa.Table):
        self._pairs = pd.Index(counts["pair"].to_numpy())
        self._values = [
            np.append(counts[name].to_numpy(), 0) for name in ("is_best", "count")
        ]

    def support(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Sum ``is_best`` and ``count`` over each row's frequent pairs, and list its remaining pairs in ``rare``."""
        pairs, offsets = flatten(batch["links"], PAIR_DTYPE)
        indices = self._pairs.get_indexer(pairs)
        sums = [
            np.diff(np.cumulative_sum(values[indices], include_initial=True)[offsets])
            for values in self._values
        ]
        misses = np.flatnonzero(indices < 0)
        rare_pairs = pa.ListArray.from_arrays(
            np.searchsorted(misses, offsets), pairs[misses]
        )
        return pa.record_batch(
            [batch["number"], *sums, rare_pairs],
            ["number", "n_best", "count_sum", "rare"],
        )
