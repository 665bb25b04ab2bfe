"""Encode texts with a byte-level BPE vocabulary, and decode token ids back to text.

No shuffle is needed. The rank file is broadcast, and each Python worker compiles it into a ``Transducer`` once and
caches the text fragments it has already encoded. Token ids are stored as binary values of little-endian unsigned
32-bit integers.

For all three operators: null texts and null ids are treated as empty; texts are never truncated; special token strings
are encoded as ordinary text; duplicate rows are preserved; empty input gives empty output; and other columns are passed
through, unless an output column has the same name.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cardsift.llm.frames import (
    BATCH_BYTES,
    cache_per_worker,
    repartition_if_small,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.tokenizer import (
    ID_DTYPE,
    FragmentEncoder,
    flatten,
    to_binary_column,
    split_by_size,
)
from cardsift.llm.transducer import Transducer, parse_ranks
from cardsift.llm.utf8 import REPLACEMENT_BYTES, Utf8StateMachine

# Pre-tokenization pattern. Merges stay within one match: a contraction, word, number, or run of symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_IDS_PER_STEP = 1 << 14


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``."""
    df = repartition_if_small(documents)
    return _apply_codec(
        df,
        rank_file,
        text_or_empty(),
        lambda codec, texts: [codec.encode(texts)],
        ids="binary",
    )


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, replacing unknown ids and invalid UTF-8 with U+FFFD."""
    ids = coalesce("ids", lit(b""))
    return _apply_codec(
        encoded,
        rank_file,
        ids,
        lambda codec, values: [codec.decode(values)],
        decoded="string",
    )


def round_trip(documents: DataFrame, rank_file: str) -> DataFrame:
    """Apply ``encode_texts`` and then ``decode_ids``, using one Python worker per task instead of two."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _apply_codec(
        repartition_if_small(documents),
        rank_file,
        text_or_empty(),
        encode_and_decode,
        ids="binary",
        decoded="string",
    )


class StreamDecoder:
    """Incrementally decodes token ids to UTF-8, for example from a model's streaming output."""

    def __init__(self, tokens: list[bytes]):
        self._spellings = pa.array([*tokens, REPLACEMENT_BYTES], pa.large_binary())
        self._characters = Utf8StateMachine()

    def feed(self, ids: np.ndarray) -> bytes:
        """Return the characters completed by these ids. A trailing partial character is buffered for the next call."""
        token_bytes, _ = flatten(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )
        return self._characters.feed(token_bytes.tobytes())

    def finish(self) -> bytes:
        """Flush the current text and reset the decoder for the next one."""
        return self._characters.finish()


class Codec:
    """Per-worker encoder and decoder for non-null columns."""

    def __init__(self, rank_file: bytes):
        tokens = parse_ranks(rank_file)
        # This regex engine classifies letters and digits as tiktoken does; the regex package uses a newer Unicode version.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        self._transducer = Transducer(tokens)
        self._encoder = FragmentEncoder(self._fragment_ids)
        self._decoder = StreamDecoder(tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of token ids."""
        return to_binary_column(*self._encoder.encode(texts))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each binary value of token ids to text."""
        ids, offsets = flatten(encoded, ID_DTYPE)
        texts = [
            self._text(ids[start:end])
            for start, end in zip(offsets[:-1], offsets[1:], strict=True)
        ]
        return pa.array(texts, pa.binary()).view(pa.string())

    def _fragment_ids(self, fragment: str) -> bytes:
        if fragment.removeprefix(" ").isalpha():
            return self._transducer.encode(fragment.encode())
        pieces = self._splitter.pre_tokenize_str(fragment)
        return b"".join(
            [self._transducer.encode(piece.encode()) for piece, _ in pieces]
        )

    def _text(self, ids: np.ndarray) -> bytes:
        chunks = [
            self._decoder.feed(ids[start : start + _IDS_PER_STEP])
            for start in range(0, len(ids), _IDS_PER_STEP)
        ]
        return b"".join([*chunks, self._decoder.finish()])


def _apply_codec(
    df: DataFrame,
    rank_file: str,
    column: Column,
    batch_fn: Callable[[Codec, pa.Array], list[pa.Array]],
    **output_types: str
) -> DataFrame:
    get_codec = cache_per_worker(df.sparkSession, Codec, Path(rank_file).read_bytes())

    @arrow_udf(", ".join(map(" ".join, output_types.items())))
    def transcode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch).to_numpy(), BATCH_BYTES
            ):
                yield pa.StructArray.from_arrays(
                    batch_fn(get_codec(), batch[start:end]), list(output_types)
                )
        pa.default_memory_pool().release_unused()

    return unwrap_rows(
        wrap_rows(df, transcode(column).alias("result")).select("row", "result.*"),
        *output_types
    )
