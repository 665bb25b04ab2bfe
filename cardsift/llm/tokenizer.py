"""Tokenization inside Spark tasks, using a tokenizer file from the ``tokenizers`` library.

Ids are serialized as little-endian unsigned 32-bit integers. Read them with ``numpy.frombuffer(ids, "<u4")``.

Natural text repeats words heavily, so texts are split into fragments at boundaries where the tokenizer would split
anyway. Each distinct fragment is encoded once per worker and cached, and the ids are concatenated. This produces the
same ids as encoding whole texts and is several times faster. If a tokenizer fails the equivalence check on the probe
texts, the encoder falls back to encoding whole texts.
"""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardsift.llm.frames import BATCH_BYTES

ID_DTYPE = np.dtype("<u4")
BYTE_DTYPE = np.dtype(np.uint8)

# Size limit of the per-worker fragment cache. Frequent fragments are seen early, so no eviction is needed.
MAX_CACHE_BYTES = 40 << 20
MAX_CACHED_FRAGMENT_LENGTH = 40
_MAX_CHUNKS = 500

# A fragment containing only these letters is a single pre-token and can be passed directly to the tokenizer's model.
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_TEXTS = [
    "It's 12,345 o'clock...  Où est-ce?\n\n\tDon't (really)!\r\n a  b \n c=d[0]; ß 日本語 é.\nNext\n\nline ",
    f" camelCase McDONALD Größe {_LATIN_LETTERS}",
    "A",
]

_OTHER, _LETTER, _DIGIT, _PUNCTUATION, _SPACE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return str(Path(directory) / file_name)


class EncodedBatch(NamedTuple):
    """A batch of rows and their token ids, where row ``i`` has ``ids[offsets[i] : offsets[i + 1]]``."""

    rows: pa.RecordBatch
    ids: np.ndarray
    offsets: np.ndarray


def make_shared_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return an executor-side function that encodes the non-null ``text`` column in slices of bounded size.

    ``end_id`` is appended to every text. Special token strings in a text are encoded as ordinary text. The tokenizer
    file is read on the driver and broadcast, so executors don't need access to it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][start:end]
                )
                yield EncodedBatch(
                    batch[start:end],
                    np.insert(ids, offsets[1:], end_id),
                    offsets + np.arange(len(offsets)),
                )
        pa.default_memory_pool().release_unused()

    return encode


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges of about ``target_size`` each. An oversized item ends its range."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary column from ids or other fixed-width values, sliced at consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Encodes batches of non-null texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(letter): self._prepared(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
            self._prepared("a")
        )
        self._by_fragment = FragmentEncoder(self._fragment_ids).encode
        self.by_fragment = encoders_match_on_probe(self._by_fragment, self._whole)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return self._by_fragment(texts) if self.by_fragment else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten(
            pa.array(
                [packed(self._ids(text)) for text in texts.to_pylist()],
                pa.large_binary(),
            ),
            ID_DTYPE,
        )

    def _fragment_ids(self, fragment: str) -> bytes:
        if _PLAIN_WORD_PATTERN.fullmatch(fragment):
            return packed(
                [
                    token.id
                    for token in self._model.tokenize(
                        fragment.translate(self._spelling)
                    )
                ]
            )
        return packed(self._ids(fragment))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _prepared(self, text: str) -> str:
        """Apply the normalizer and pre-tokenizer to get the text that the tokenizer's model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )


class FragmentEncoder:
    """Splits texts at boundaries that no token can span, and calls ``encode_fragment`` only on cache misses.

    ``find_boundaries`` computes the split points from the concatenated text bytes and the text offsets. By default,
    texts are split at word ends.
    """

    def __init__(
        self,
        encode_fragment: Callable[[str], bytes],
        find_boundaries: Callable[..., np.ndarray] | None = None,
    ):
        self._fragment_ids = encode_fragment
        self._cuts = find_boundaries or _cuts
        self._remembered = pa.schema(
            {"fragment": pa.string(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        boundaries = self._cuts(data, text_offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids, offsets = flatten(
            self._look_up(fragments.dictionary).take(fragments.indices), ID_DTYPE
        )
        return (
            ids,
            offsets[np.searchsorted(boundaries, text_offsets.astype(boundaries.dtype))],
        )

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the ids of distinct fragments, using the cache where possible."""
        indices = pc.index_in(self._remembered["fragment"], fragments)
        hits = pa.table({"place": indices, "ids": self._remembered["ids"]}).drop_null()
        miss_indices = np.delete(
            np.arange(len(fragments), dtype=np.int32), hits["place"].to_numpy()
        )
        misses = fragments.take(miss_indices)
        miss_ids = pa.array(
            map(self._fragment_ids, misses.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        if self._remembered.get_total_buffer_size() < MAX_CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.binary_length(misses), MAX_CACHED_FRAGMENT_LENGTH
            )
            new_entries = pa.table(
                [misses, miss_ids], self._remembered.schema.names
            ).filter(is_cacheable)
            self._remembered = pa.concat_tables([self._remembered, new_entries])
            if indices.num_chunks > _MAX_CHUNKS:
                self._remembered = self._remembered.combine_chunks()
        results = pa.concat_tables(
            [hits, pa.table({"place": miss_indices, "ids": miss_ids})]
        )
        return (
            results["ids"]
            .combine_chunks()
            .take(np.argsort(results["place"].to_numpy()))
        )


def encoders_match_on_probe(
    encode_a: Callable[[pa.Array], tuple], encode_b: Callable[[pa.Array], tuple]
) -> bool:
    """Return whether two encoding functions produce the same ids for a few edge-case texts."""
    return all(
        map(
            np.array_equal,
            encode_a(pa.array(_PROBE_TEXTS)),
            encode_b(pa.array(_PROBE_TEXTS)),
        )
    )


def packed(ids: Sequence[int]) -> bytes:
    """Serialize ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def flatten(
    values: pa.Array, dtype: np.dtype = BYTE_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string or binary values as a ``dtype`` array, and their offsets in elements."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // dtype.itemsize


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    Splits occur between texts, where whitespace or punctuation ends a word, and where a word follows a single newline.
    """
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)
    prev_class, next_class = classes[:-1], classes[1:]
    is_non_space = (prev_class != _OTHER) & (prev_class != _SPACE)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    is_non_space[1:] |= data[:-2] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space & (next_class == _SPACE) | (
        prev_class == _LETTER
    ) & (next_class == _PUNCTUATION)
    is_boundary[2:-1] |= (
        is_non_space[:-1] & (data[1:-1] == ord("\n")) & (next_class[1:] == _LETTER)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)
