"""Fixed-size hashed bitmaps of the character n-grams, words and word bigrams found in trusted documents."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from cardsift.functions.hashing import hash_uniform
from cardsift.llm.frames import small_batches, text_or_empty
from cardsift.llm.ngrams import TextBatch, Items
from cardsift.llm.tokenizer import split_by_size

NGRAM_KINDS = ("characters", "words", "word_pairs")
BUCKET_BITS = 22
# Feature extraction needs roughly 50 times the text size in memory.
BATCH_TEXT_BYTES = 1 << 19

_NUM_TASKS = 8
_PARTIAL_LEXICON_SCHEMA = "text_hashes array<bigint>, once binary, twice binary"


class Lexicon:
    """Tracks whether each n-gram hash bucket occurs in zero, one or multiple distinct texts. Starts empty.

    Texts that are part of the lexicon are scored leave-one-out. Otherwise they would have fewer unseen n-grams than any
    new high-quality text, and a classifier would overfit to that leakage.
    """

    def __init__(self) -> None:
        self._text_hashes = np.empty(0, np.int64)
        self._once, self._twice = np.zeros(
            (2, len(NGRAM_KINDS) << BUCKET_BITS - 3), np.uint8
        )

    def as_row(self) -> pa.RecordBatch:
        """Serialize to a single-row batch whose columns match the parameters of ``add``."""
        once = self._once.tobytes()
        twice = self._twice.tobytes()
        return pa.record_batch(
            {"text_hashes": [self._text_hashes], "once": [once], "twice": [twice]}
        )

    def add(self, text_hashes: list[int], once: bytes, twice: bytes) -> None:
        """Merge in more texts, given bitmaps of the buckets that occur in at least one and at least two of them."""
        self._text_hashes = np.append(
            self._text_hashes, np.array(text_hashes, np.int64)
        )
        self._twice |= (
            np.frombuffer(twice, np.uint8) | np.frombuffer(once, np.uint8) & self._once
        )
        self._once |= np.frombuffer(once, np.uint8)

    def unfamiliar_shares(
        self, batch: TextBatch, text_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each of ``NGRAM_KINDS``, yield the fraction of each text's n-grams found in no other lexicon text."""
        in_lexicon = np.isin(text_hashes, self._text_hashes)
        for kind, (text_indices, hashes) in enumerate(_ngrams(batch)):
            buckets = (hashes >> 64 - BUCKET_BITS).astype(np.int32) + (
                kind << BUCKET_BITS
            )
            seen_bits = self._once[buckets >> 3]
            if in_lexicon.any():
                seen_bits = np.where(
                    in_lexicon[text_indices], self._twice[buckets >> 3], seen_bits
                )
            is_unseen = seen_bits >> (buckets & 7) & 1 == 0
            yield batch.count(text_indices[is_unseen]) / np.maximum(
                batch.count(text_indices), 1
            )


def build_lexicon(
    documents: DataFrame, trusted_ids: DataFrame, max_documents: int
) -> Lexicon:
    """Build a lexicon from up to ``max_documents`` trusted ids, one full text each. Duplicate texts count once."""
    matched_ids = (
        documents.select("doc_id")
        .distinct()
        .join(trusted_ids.select("doc_id").distinct(), "doc_id")
    )
    sampled_ids = broadcast(
        matched_ids.orderBy(hash_uniform("doc_id")).limit(max_documents)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        sampled_ids, "doc_id"
    )
    doc_texts = (
        texts.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("text")
        .repartition(_NUM_TASKS, "text")
    )
    partials = (
        doc_texts.distinct()
        .withColumn("hash", xxhash64("text"))
        .mapInArrow(_build_partial_lexicon, _PARTIAL_LEXICON_SCHEMA)
    )
    with small_batches(documents.sparkSession):
        return _merge_lexicons(
            [
                partials.repartition(1)
                .mapInArrow(
                    lambda batches: iter([_merge_lexicons(batches).as_row()]),
                    _PARTIAL_LEXICON_SCHEMA,
                )
                .toArrow()
            ]
        )


def _merge_lexicons(batches: Iterable[pa.RecordBatch | pa.Table]) -> Lexicon:
    lexicon = Lexicon()
    for row in (row for batch in batches for row in batch.to_pylist()):
        lexicon.add(**row)
    return lexicon


def _ngrams(batch: TextBatch) -> list[Items]:
    return [batch.characters(), batch.words, batch.words.runs(2)]


def _build_partial_lexicon(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros((len(NGRAM_KINDS), 1 << BUCKET_BITS), np.uint8)
    text_hashes = []
    for batch in batches:
        text_hashes += batch["hash"].to_pylist()
        for start, end in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), BATCH_TEXT_BYTES
        ):
            for kind_freqs, ngrams in zip(
                doc_freqs, _ngrams(TextBatch(batch["text"][start:end])), strict=True
            ):
                buckets, counts = np.unique_counts(ngrams.distinct(BUCKET_BITS).hashes)
                kind_freqs[buckets] = np.minimum(kind_freqs[buckets] + counts, 2)
    if text_hashes:
        once, twice = (
            np.packbits(doc_freqs > threshold, bitorder="little").tobytes()
            for threshold in (0, 1)
        )
        yield pa.record_batch(
            {"text_hashes": [text_hashes], "once": [once], "twice": [twice]}
        )
