"""A common interface to ``tokenizers`` and SentencePiece models: batch encoding and the bytes of each token ID."""

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from cardsift.llm.tokenizer import (
    ID_DTYPE,
    Encoder,
    FragmentEncoder,
    encoders_match_on_probe,
    flatten,
    packed,
)

_WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Serialized ``normalizer_spec { add_dummy_prefix: false }``. In protobuf, a later field overrides an earlier one.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


class Vocabulary(NamedTuple):
    """``encode`` returns a batch's flattened token IDs and text offsets. It adds no special tokens or prefix space."""

    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    spellings: pa.LargeBinaryArray


def load_byte_level_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Load a byte-level tokenizer from the JSON format of the ``tokenizers`` library."""
    # The vocabulary maps printable Latin-1 bytes to themselves and all others, in order, to code points from U+0100.
    printable_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    codepoint_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable_bytes), 256)
    )
    id_to_token = {
        token_id: token
        for token, token_id in json.loads(tokenizer_json)["model"]["vocab"].items()
    }
    token_bytes = [
        id_to_token.get(token_id, "").translate(codepoint_to_byte).encode("latin-1")
        for token_id in range(max(id_to_token) + 1)
    ]
    return Vocabulary(
        Encoder(tokenizer_json).encode, pa.array(token_bytes, pa.large_binary())
    )


def load_sentencepiece_vocabulary(model: bytes) -> Vocabulary:
    """Load a SentencePiece model. Texts are split where no token can span, unless a probe shows this changes IDs."""
    processor = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX_PROTO)
    token_bytes = [
        (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        )
    ]
    # Splitting inside words would produce more fragments without saving any tokenizer calls.
    can_split = np.ones((256, 256), bool)
    is_word_byte = np.array(
        [byte >= 0x80 or chr(byte).isalpha() for byte in range(256)]
    )
    can_split[np.ix_(is_word_byte, is_word_byte)] = False
    for left, right in {
        pair for token in token_bytes for pair in zip(token, token[1:], strict=False)
    }:
        can_split[left, right] = False

    def find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def encode_text(text: str) -> bytes:
        return packed(processor.encode(text))

    def encode_unsplit(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten(
            pa.array(map(encode_text, texts.to_pylist()), pa.large_binary()), ID_DTYPE
        )

    encode_by_fragment = FragmentEncoder(encode_text, find_split_offsets).encode
    encode = (
        encode_by_fragment
        if encoders_match_on_probe(encode_by_fragment, encode_unsplit)
        else encode_unsplit
    )
    return Vocabulary(encode, pa.array(token_bytes, pa.large_binary()))
