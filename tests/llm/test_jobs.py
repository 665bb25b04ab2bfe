"""Test the corpus jobs on the sample tables against simple reference implementations."""

import html
import math
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest

from cardsift.llm import jobs, jobs_sql
from tests.llm import corpus
from tests.support import assert_matches_sql


@pytest.fixture
def folder(samples):
    return str(samples / "sf0.1")


def column(folder: str, table_name: str, name: str) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[name].to_pylist(), strict=True)))


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_blocks(spark, folder):
    expected, start = [], 0
    for doc_id, text in column(folder, "documents", "text").items():
        ids = corpus.token_ids("byte_bpe_50k.json", text)
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted(jobs.token_blocks(spark, folder).collect()) == expected


def test_packed_sequences(spark, folder):
    expected = []
    for doc_id, text in column(folder, "documents", "text").items():
        ids = corpus.token_ids("word_bpe_49k.json", text)
        chunks = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc_id, n, n * 2048, len(chunk), checksum(chunk))
            for n, chunk in enumerate(chunks)
        ]
    result = (
        jobs.packed_sequences(spark, folder)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert sorted(result.iloc[:, :5].itertuples(index=False)) == expected
    end_offsets = result.groupby("sequence_id").length.cumsum()
    assert (
        result.offset + result.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    assert result.sequence_id.nunique() <= math.ceil(result.length.sum() / 2048) + 1


def test_near_duplicate_groups(spark, folder):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, folder),
        jobs_sql.NEAR_DUPLICATE_GROUPS,
        folder,
    )


def test_balanced_shards(spark, folder):
    result = (
        jobs.balanced_shards(spark, folder).toPandas().sort_values(["shard", "slot"])
    )
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in column(folder, "documents", "text").items()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    sizes = result.groupby("shard")["size"].sum()
    assert sorted(result.iloc[:, :3].itertuples(index=False)) == expected and list(
        sizes.index
    ) == list(range(40))
    assert (result.slot == result.groupby("shard").cumcount()).all()
    groups = result.groupby(["size", "text_crc32"])
    assert (
        groups.shard.nunique().max() == 1
        and (sizes - sizes.mean()).abs().max() <= result["size"].max()
    )


def test_main_text(spark, folder):
    expected = {}
    for page_id, page in column(folder, "pages", "html").items():
        article = "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page_id] = "\n".join(filter(None, blocks))
    assert (
        dict(jobs.main_text(spark, folder).select("page_id", "text").collect())
        == expected
    )


def test_divergence_rules(spark, folder):
    result_df = jobs.divergence_rules(spark, folder)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), jobs_sql.BASE_MEASURES, folder
    )
