"""Document-level text quality features: surface statistics and unfamiliar n-gram ratios, all between 0 and 1."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, xxhash64

from cardsift.llm.frames import text_or_empty
from cardsift.llm.lexicon import NGRAM_KINDS, BATCH_TEXT_BYTES, Lexicon
from cardsift.llm.ngrams import TextBatch
from cardsift.llm.tokenizer import split_by_size

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _SENTENCE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_PUNCTUATION
    ),
}
SURFACE_FEATURES = (
    *CHARACTER_CLASSES,
    "words_per_character",
    "plain_words",
    "word_variety",
    "stutter",
    "repeated_phrases",
    "repeated_lines",
    "lines_per_word",
)
FEATURES = (*SURFACE_FEATURES, *(f"unfamiliar_{kind}" for kind in NGRAM_KINDS))

_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)


def text_features_column(
    spark: SparkSession, text: Column | str, lexicon: Lexicon
) -> Column:
    """Return a struct column with the ``features`` array and the near-duplicate key ``family``.

    Null texts and texts without words get zeros.
    """
    lexicon_broadcast = spark.sparkContext.broadcast(lexicon)

    @arrow_udf("features array<float>, family bigint")
    def compute_features(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            for start, end in split_by_size(
                pc.binary_length(texts).to_numpy(), BATCH_TEXT_BYTES
            ):
                batch = TextBatch(texts[start:end])
                features = extract_features(
                    batch, hashes[start:end].to_numpy(), lexicon_broadcast.value
                )
                vectors = pa.ListArray.from_arrays(
                    np.arange(0, features.size + 1, len(FEATURES)), features.ravel()
                )
                yield pa.StructArray.from_arrays(
                    [vectors, families(batch)], ["features", "family"]
                )
        pa.default_memory_pool().release_unused()

    return compute_features(text_or_empty(text), xxhash64(text_or_empty(text)))


def extract_features(
    batch: TextBatch, text_hashes: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. ``text_hashes`` identifies the texts the lexicon was trained on."""
    features = np.column_stack(
        [
            *_compute_surface_features(batch),
            *lexicon.unfamiliar_shares(batch, text_hashes),
        ]
    )
    features[batch.count(batch.words.owners) == 0] = 0
    return features.astype(np.float32)


def families(batch: TextBatch) -> np.ndarray:
    """Return a near-duplicate key per text: the MinHash of its word 5-grams, which most near duplicates share.

    Texts with fewer than five words fall back to the sum of their word hashes.
    """
    min_hashes = np.full(len(batch.texts), np.iinfo(np.uint64).max)
    hash_sums = np.zeros(len(batch.texts), np.uint64)
    np.minimum.at(min_hashes, *batch.words.runs(5))
    np.add.at(hash_sums, *batch.words)
    return np.where(batch.count(batch.words.owners) >= 5, min_hashes, hash_sums).view(
        np.int64
    )


def _compute_surface_features(batch: TextBatch) -> Iterator[np.ndarray]:
    (text_ids, hashes), trigrams = batch.words, batch.words.runs(3)
    n_chars = pc.utf8_length(batch.texts).to_numpy()
    n_words = batch.count(text_ids)
    classes = np.frombuffer(batch.data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    for class_id in range(1, len(CHARACTER_CLASSES) + 1):
        yield _safe_divide(
            np.diff(
                np.searchsorted(np.flatnonzero(classes == class_id), batch.offsets)
            ),
            n_chars,
        )
    yield _safe_divide(n_words, n_chars)
    yield _safe_divide(
        batch.count(
            text_ids[pc.utf8_is_alpha(batch.spellings).to_numpy(zero_copy_only=False)]
        ),
        n_words,
    )
    yield _safe_divide(
        np.log1p(batch.count(batch.words.distinct().owners)), np.log1p(n_words)
    )
    yield _safe_divide(
        batch.count(
            text_ids[1:][(hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])]
        ),
        n_words,
    )

    n_trigrams = batch.count(trigrams.owners)
    yield _safe_divide(n_trigrams - batch.count(trigrams.distinct().owners), n_trigrams)
    distinct_lines = batch.lines.group_by(
        ["owner", "line"], use_threads=False
    ).aggregate([])
    line_chars, distinct_line_chars = (
        batch.count(lines["owner"].to_numpy(), pc.utf8_length(lines["line"]).to_numpy())
        for lines in (batch.lines, distinct_lines)
    )
    yield _safe_divide(line_chars - distinct_line_chars, line_chars)
    yield _safe_divide(batch.count(batch.lines["owner"].to_numpy()), n_words)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
