"""Tests for tokenization, the block codec and the token store."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from cardsift.llm.block_codec import IDS_PER_BLOCK, decode_blocks, encode_blocks
from cardsift.llm.jobs import PACKING_TOKENIZER, STORE_TOKENIZER
from cardsift.llm.token_store import read_documents, read_id_range, write_token_store
from cardsift.llm.tokenizer import Encoder, tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, prose, token_ids, unpacked

EDGE_CASE_CHARS = "aZs'tlÉéßÿ×1.-<_ \n\n\t\r\x1c\x85\u00a0\u2028\u0301\u0338Σ日😀"
TEXT_STRATEGY = st.text(st.sampled_from(EDGE_CASE_CHARS)) | st.text()


@pytest.fixture(scope="module", params=[STORE_TOKENIZER, PACKING_TOKENIZER])
def named_encoder(request):
    return request.param, Encoder(Path(tokenizer_path(request.param)).read_text())


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_fragment_encoding_matches_full_text_encoding(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert encoder.by_fragment
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        token_ids(tokenizer_name, text)[:-1] for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_path(STORE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = Encoder(tokenizer.to_str())
    assert not encoder.by_fragment
    assert (
        encoder.encode(pa.array([prose(1)]))[0].tolist()
        == tokenizer.encode(prose(1)).ids
    )


@settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.integers(1, 100),
    st.integers(0, 99),
)
def test_blocks_round_trip_and_decode_independently(
    n_ids, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    ids = rng.integers(
        0, 1 << np.where(rng.random(n_ids) < 0.1, outlier_bits, typical_bits)
    ).astype("<u4")
    encoded, block_offsets = encode_blocks(ids, percentile)
    assert decode_blocks(encoded, block_offsets)[:n_ids].tolist() == ids.tolist()
    last_block_ids = ids[(len(block_offsets) - 1) * IDS_PER_BLOCK :]
    assert (
        decode_blocks(encoded, block_offsets[-1:])[: len(last_block_ids)].tolist()
        == last_block_ids.tolist()
    )


def test_single_outlier_is_patched_without_increasing_bit_width():
    ids = np.array([1_000, 1_001, 1_002, 1_003] * 32, "<u4")
    ids[5] = 1_000 + (0x1234 << 2) + 1
    header = b"\xe8\x03\x00\x00\x02\x01\x02"
    packed = bytes([0b11100100] * 32)
    exception = b"\x05\x34\x12"
    assert encode_blocks(ids, 90)[0] == header + packed + exception


@pytest.mark.usefixtures("as_if_huge")
def test_store_contains_all_rows_in_id_order_and_supports_range_reads(spark, tmp_path):
    rows = [*((-i, prose(i)) for i in range(60)), *edge_case_rows()]
    path = str(tmp_path)
    docs_df = documents(spark, rows, ["part", "offset", "blocks"])
    write_token_store(docs_df, path, tokenizer_path(STORE_TOKENIZER), segment_ids=1_000)
    stored_rows = read_documents(spark, path).orderBy("start").collect()

    actual = [(row.doc_id, unpacked(row.ids)) for row in stored_rows]
    token_stream = []
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, token_ids(STORE_TOKENIZER, text)) for doc_id, text in rows), key=repr
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.ids) // 4)
        token_stream += unpacked(row.ids)
    for start, stop in [
        (130, 5_000),
        (7, 7),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        chunks = sorted(read_id_range(spark, path, start, stop).collect())
        assert (
            unpacked(b"".join(chunk.ids for chunk in chunks))
            == token_stream[start:stop]
        )


@pytest.mark.usefixtures("as_if_huge")
def test_heavily_duplicated_row_is_spread_across_write_tasks(spark, tmp_path):
    docs_df = spark.range(4_000, numPartitions=16).selectExpr(
        "if(id % 4 = 0, id, NULL) AS doc_id", "'same' AS text"
    )
    write_token_store(docs_df, str(tmp_path), tokenizer_path(STORE_TOKENIZER))
    segments_by_task = (
        spark.read.parquet(f"{tmp_path}/segments")
        .selectExpr("part", "size(doc_ids) AS size")
        .groupBy("part")
    )
    assert max(n_docs for _, n_docs in segments_by_task.sum("size").collect()) < 1_500
    assert sorted(
        row.start for row in read_documents(spark, str(tmp_path)).collect()
    ) == list(range(0, 8_000, 2))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_token_store(
        documents(spark, []), str(tmp_path), tokenizer_path(STORE_TOKENIZER)
    )
    assert read_documents(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_store(
            documents(spark, []), str(tmp_path), tokenizer_path(STORE_TOKENIZER)
        )
