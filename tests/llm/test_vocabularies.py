"""Test fragment encoding in both alignment vocabularies against full-text encoding by their tokenizer libraries."""

import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsift.llm.tokenizer import tokenizer_path
from cardsift.llm.vocabularies import (
    Vocabulary,
    load_byte_level_vocabulary,
    load_sentencepiece_vocabulary,
)

# Synthetic texts are built from fragments whose boundaries would expose an incorrect split.
WHITESPACE_FRAGMENTS = [
    "  ",
    " " * 17,
    "\r\n",
    *" \n\t\x0b\x1c\x85\xa0\u2028\u3000\ufeff\0",
]
WORD_FRAGMENTS = "'s 'S 'll ' the Z é e\u0301 ß 日本 😀 12 ² × ... - _ \ufffd <|endoftext|> <s> </s> <unk> <0x41>".split()
TEXTS = [
    "".join(
        random.Random(seed).choices(
            WHITESPACE_FRAGMENTS + WORD_FRAGMENTS, k=1 + seed % 14
        )
    )
    for seed in range(3_000)
]
SPACE_PREFIXED_TEXTS = [f" {text}" for text in TEXTS]


def unpack_token_ids(vocabulary: Vocabulary) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(SPACE_PREFIXED_TEXTS))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_byte_level_encoding_matches_library():
    tokenizer_json = Path(tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.encode_special_tokens = True
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids
        for text in SPACE_PREFIXED_TEXTS
    ]
    assert unpack_token_ids(load_byte_level_vocabulary(tokenizer_json)) == expected


def test_sentencepiece_encoding_matches_library():
    model_proto = Path(tokenizer_path("piece_bpe_32k.model")).read_bytes()
    assert unpack_token_ids(
        load_sentencepiece_vocabulary(model_proto)
    ) == SentencePieceProcessor(model_proto=model_proto).encode(TEXTS, num_threads=1)
