"""Test token alignment against a byte-level reference implementation that processes full texts."""

import hashlib
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cardsift.llm import jobs
from cardsift.llm.alignment import align_tokens, count_pairs, with_link_support
from cardsift.llm.lockstep import merge_in_lockstep
from cardsift.llm.tokenizer import packed, tokenizer_path
from cardsift.llm.transducer import parse_ranks
from tests.llm.corpus import documents, edge_case_rows, prose, token_ids
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "  two  spaces   ",
    "a▁b",
    "<s> <0x41> </s> <unk>",
    "x;\r\n});\r\r",
    "ﬁ \ufffd 12.5% Ġ l'été…",
]


@cache
def libraries() -> tuple[list[bytes], SentencePieceProcessor]:
    a_vocab = parse_ranks(Path(tokenizer_path(jobs.RANK_FILE)).read_bytes())
    return a_vocab, SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_TOKENIZER)
    )


def owners(tokens: list[bytes]) -> list[int]:
    return [
        token_index
        for token_index, token_bytes in enumerate(tokens)
        for _ in token_bytes
    ]


def reference_alignment(
    text: str | None,
) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Align tokens by byte overlap and return the A and B token counts, alignment groups and linked ID pairs."""
    a_vocab, b_tokenizer = libraries()
    a_ids = token_ids(jobs.STORE_TOKENIZER, f" {text}")[:-1]
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [a_vocab[token_id] for token_id in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(
            b_ids, map(b_tokenizer.id_to_piece, b_ids), strict=True
        )
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, [], []
    links = [
        link for link, _ in groupby(zip(owners(a_bytes), owners(b_bytes), strict=True))
    ]
    groups = []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return (
        len(a_ids),
        len(b_ids),
        serialized_groups,
        [(a_ids[i], b_ids[j]) for i, j in links],
    )


def reference_results(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the expected per-document results and the token ID pair table.

    Each result holds the document ID, sizes, groups, links, best-link count and summed pair counts.
    """
    alignments = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(link for *_, links in alignments for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    results = [
        (
            doc_id,
            n_a,
            n_b,
            len(groups),
            len(links),
            ";".join(groups),
            packed([token_id for link in links for token_id in link]),
        )
        + (
            sum(pair_counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(map(pair_counts.get, links)),
        )
        for doc_id, n_a, n_b, groups, links in alignments
    ]
    return results, [
        (a_id, b_id, count, count == max_count_by_b_id[b_id])
        for (a_id, b_id), count in pair_counts.items()
    ]


def run_alignment(df):
    return align_tokens(
        df, tokenizer_path(jobs.STORE_TOKENIZER), tokenizer_path(jobs.PIECE_TOKENIZER)
    )


@given(st.lists(st.lists(st.tuples(st.booleans(), st.booleans()))), st.integers(1, 9))
def test_lockstep_merge_links_exactly_the_overlapping_tokens(texts, lane_tokens):
    boundary_flags = [
        flags for text in texts if text for flags in [*text[:-1], (True, True)]
    ]
    a_ends, b_ends = (
        np.flatnonzero([flags[side] for flags in boundary_flags]) + 1 for side in (0, 1)
    )
    a_offsets = np.searchsorted(a_ends, np.cumsum([0, *map(len, texts)]), side="right")
    expected = [
        (i, j, a_end == b_end)
        for i, (a_start, a_end) in enumerate(zip([0, *a_ends], a_ends, strict=False))
        for j, (b_start, b_end) in enumerate(zip([0, *b_ends], b_ends, strict=False))
        if a_start < b_end and b_start < a_end
    ]
    assert (
        list(
            zip(*merge_in_lockstep(a_ends, b_ends, a_offsets, lane_tokens), strict=True)
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 200, 1])
@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_link_support_is_independent_of_broadcast_limit(
    spark, broadcast_pairs
):
    rows = [*edge_case_rows(), *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(20))])]
    df = documents(
        spark,
        rows,
        clashing=["row", "number", "links", "N_BEST", "alignment", "a``b.c"],
    )
    result = with_link_support(run_alignment(df), broadcast_pairs)
    assert result.columns[:7] == [
        "doc_id",
        "text",
        "lang",
        "row",
        "number",
        "alignment",
        "a`b.c",
    ]
    assert_same_rows(
        [(row[0], *row[7:]) for row in result.collect()], reference_results(rows)[0]
    )


def test_count_pairs_marks_all_ties_as_best(spark):
    rows = list(enumerate(["1", "12", "13", *map(prose, range(5))]))
    pairs = count_pairs(run_alignment(documents(spark, rows))).collect()
    assert_same_rows(pairs, reference_results(rows)[1])
    assert max(Counter(pair.b_id for pair in pairs if pair.is_best).values()) > 1


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_input_without_tokens_yields_empty_alignments(spark, texts):
    result = with_link_support(
        run_alignment(documents(spark, list(enumerate(texts))))
    ).collect()
    assert [row[3:] for row in result] == [(0, 0, 0, 0, "", b"", 0, 0)] * len(texts)


def test_job_matches_reference_on_sample_documents(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    results, _ = reference_results(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True))
    )
    expected = [
        (*row[:5], *row[7:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in results
    ]
    assert_same_rows(jobs.token_alignments(spark, sample_dir).collect(), expected)
