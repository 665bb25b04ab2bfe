"""Test the BPE transducer against tiktoken and the streaming decoder against Python's UTF-8 decoder."""

import base64
import codecs
import hashlib
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import jobs
from cardsift.llm.byte_bpe import (
    SPLIT_PATTERN,
    Codec,
    StreamDecoder,
    decode_ids,
    encode_texts,
    round_trip,
)
from cardsift.llm.tokenizer import packed, tokenizer_path
from cardsift.llm.transducer import Transducer, parse_ranks
from cardsift.llm.utf8 import Utf8StateMachine
from cardsift.operators.rows import create_small_df
from tests.llm.corpus import documents, edge_case_rows, unpacked
from tests.support import assert_same_rows

RANK_FILES = [jobs.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
SINGLE_BYTES = [bytes([value]) for value in range(256)]
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4"


@cache
def rank_bytes(name: str = jobs.RANK_FILE) -> bytes:
    return Path(tokenizer_path(name)).read_bytes()


@cache
def codec(name: str) -> Codec:
    return Codec(rank_bytes(name))


@cache
def library(name: str = jobs.RANK_FILE) -> tiktoken.Encoding:
    return build_tiktoken_encoding(parse_ranks(rank_bytes(name)), SPLIT_PATTERN)


def build_tiktoken_encoding(tokens: list[bytes], pattern: str) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(st.text() | st.text(" \n\t'stlre.1é日 \u0085\x1c"), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    ids = codec(name).encode(pa.array(texts))
    assert list(map(unpacked, ids.to_pylist())) == list(
        map(library(name).encode_ordinary, texts)
    )
    assert codec(name).decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_unicode_planes():
    code_points = [
        *range(0x600),
        *range(0x600, 0xD800, 13),
        *range(0xE000, 0x34000, 29),
    ]
    text = "".join(
        f" a{chr(code_point)}'s1{chr(code_point)}" for code_point in code_points
    )
    assert unpacked(
        codec(jobs.RANK_FILE).encode(pa.array([text]))[0].as_py()
    ) == library().encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_ties_match_tiktoken_with_small_transition_cache(seed):
    rng = random.Random(seed)
    tokens = list(SINGLE_BYTES)
    for _ in range(25):
        ids = build_tiktoken_encoding(tokens, ".+").encode_ordinary(
            "".join(rng.choices("aab", k=200))
        )
        index = rng.randrange(len(ids) - 1)
        tokens.append(tokens[ids[index]] + tokens[ids[index + 1]])
    transducer = Transducer(tokens, max_transitions=10)
    reference = build_tiktoken_encoding(tokens, ".+")
    for length in range(80):
        text = "".join(rng.choices("aab", k=length))
        assert unpacked(transducer.encode(text.encode())) == reference.encode_ordinary(
            text
        )
        assert transducer.transitions <= 10


@pytest.mark.parametrize("alphabet", ["a", "ab", "etaoinshr", "-", "0123456789"])
def test_transducer_has_bounded_lookahead_and_caches_transitions(alphabet):
    transducer = Transducer(parse_ranks(rank_bytes()))
    assert transducer.transitions == 0
    data = "".join(random.Random(0).choices(alphabet, k=20_000)).encode()
    encoded = transducer.encode(data)
    transition_count = transducer.transitions
    for length in range(1, len(data), 997):
        emitted, pending = transducer.read(data[:length])
        assert encoded.startswith(emitted) and len(unpacked(pending)) <= 5
    assert transducer.transitions == transition_count


@pytest.mark.parametrize(
    "alphabet", ["a", " ", "=", "ACGT", "0123456789", "日本語の文章"]
)
def test_long_unsplittable_text_matches_tiktoken(alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=10_000))
    (ids,) = codec(jobs.RANK_FILE).encode(pa.array([text])).to_pylist()
    assert unpacked(ids) == library().encode_ordinary(text)


def test_rejects_invalid_merge_ranks():
    with pytest.raises(ValueError, match="single bytes"):
        parse_ranks(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="Token 256 is not a merge"):
        Transducer([*SINGLE_BYTES, b"abc"])


@settings(max_examples=500)
@given(st.lists(st.binary() | st.lists(st.sampled_from(EDGE_BYTES)).map(bytes)))
def test_utf8_state_machine_matches_python_replacement_for_any_chunking(chunks):
    machine = Utf8StateMachine()
    texts = [machine.feed(chunk).decode() for chunk in chunks]
    assert "".join(texts) + machine.finish().decode() == codecs.decode(
        b"".join(chunks), "utf-8", "replace"
    )


def test_multi_token_character_is_emitted_on_last_token():
    decoder = StreamDecoder(parse_ranks(rank_bytes()))
    chunks = [
        decoder.feed(np.array([token])) for token in library().encode_ordinary("a😀")
    ]
    assert chunks == [b"a", b"", "😀".encode()] and decoder.finish() == b""


def test_round_trip_preserves_edge_case_rows_and_replaces_conflicting_columns(spark):
    rank_file = tokenizer_path(jobs.RANK_FILE)
    rows = edge_case_rows()
    df = documents(spark, rows, clashing=["row", "result", "IDS", "decoded", "a``b.c"])
    encode = library().encode_ordinary
    expected = [
        (doc_id, text, "en", *["extra"] * 3, packed(encode(text or "")), text or "")
        for doc_id, text in rows
    ]
    for result_df in (
        round_trip(df, rank_file),
        decode_ids(encode_texts(df, rank_file), rank_file),
    ):
        assert result_df.columns == [
            "doc_id",
            "text",
            "lang",
            "row",
            "result",
            "a`b.c",
            "ids",
            "decoded",
        ]
        assert_same_rows(result_df.collect(), expected)
    assert round_trip(df.limit(0), rank_file).collect() == []


def test_decode_handles_null_unknown_and_truncated_ids(spark):
    prefix = library().encode_ordinary("😀")[:1]
    cases = {
        None: "",
        b"": "",
        packed([*prefix, 64]): "\ufffda",
        packed(prefix): "\ufffd",
        packed([2**32 - 1]): "\ufffd",
    }
    encoded_df = create_small_df(spark, [(ids,) for ids in cases], "ids binary")
    assert (
        dict(decode_ids(encoded_df, tokenizer_path(jobs.RANK_FILE)).collect()) == cases
    )


def test_round_trip_job_returns_digests_for_all_sample_documents(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library().encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (packed(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    result_df = jobs.bpe_round_trip(spark, sample_dir)
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert_same_rows(result_df.collect(), expected)
