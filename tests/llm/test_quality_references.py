"""Test quality rule baselines, distances and verdicts against plain Python. Low-quality texts are deliberately corrupted."""

import math
import random
import re
import string
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
import pytest

from cardsift.llm.quality_rules import evaluate_quality
from tests.llm.corpus import documents, junk, prose
from tests.support import actions

TO_CYRILLIC = str.maketrans(
    string.ascii_lowercase + "é", "".join(map(chr, range(0x430, 0x430 + 27)))
)
CHAR_CLASS_BY_CATEGORY = {"Ll": 0, "Zs": 1, "Cc": 1, "Lu": 2, "Nd": 3}

ROWS = [
    *((i, prose(i, 5 + i), "en") for i in range(150)),
    *((200 + i, junk(200 + i), "en") for i in range(12)),
    *((300 + i, prose(300 + i % 25, lang="de"), "de") for i in range(40)),
    (400, prose(400, lang="de"), "en"),
    (401, junk(404), None),
    (402, prose(402), None),
]
CYRILLIC_ROWS = [
    (500 + i, prose(500 + i).translate(TO_CYRILLIC), "ru") for i in range(20)
]
# Duplicates of a word list. Without deduplication, its words would be the most frequent in the language.
WORD_LIST = " ".join(
    first + second for first in "vwxyz" for second in string.ascii_lowercase
)
WORD_LIST_ROWS = [(1_000 + i, WORD_LIST, "de") for i in range(250)]


class DocumentMetrics(NamedTuple):
    """Per-document metrics used to compute the expected verdicts."""

    doc_id: int
    lang: str | None
    is_cyrillic: bool
    weight: float
    words: list[str]
    characters: np.ndarray | None


def measured(
    doc_id: int, text: str, lang: str | None, n_copies: int
) -> DocumentMetrics:
    char_classes = [
        (
            4
            if char in ".,;:?'\"()-"
            else CHAR_CLASS_BY_CATEGORY.get(unicodedata.category(char), 5)
        )
        for char in text
    ]
    char_shares = (
        np.bincount(char_classes, minlength=6) / len(text) if len(text) >= 100 else None
    )
    return DocumentMetrics(
        doc_id,
        lang,
        bool(re.search("[а-я]", text)),
        1 / n_copies,
        text.split(),
        char_shares,
    )


def size(docs: list[DocumentMetrics]) -> int:
    return round(sum(len(doc.words) * doc.weight for doc in docs))


def get_median_length_shares(docs: list[DocumentMetrics]) -> np.ndarray:
    shares_by_text = {
        tuple(doc.words): doc.characters for doc in docs if doc.characters is not None
    }
    medians = np.median(np.round(list(shares_by_text.values()), 3), axis=0)
    return medians / medians.sum()


def word_shares(lang_docs: list[DocumentMetrics]) -> dict[int, np.ndarray]:
    word_counts = Counter(
        word for words in {tuple(doc.words) for doc in lang_docs} for word in words
    )
    common_words = sorted(
        word_counts, key=lambda word: (not word.isalpha(), -word_counts[word], word)
    )[:24]
    eligible_docs = (doc for doc in lang_docs if len(doc.words) >= 50)
    shares_by_id = {
        doc.doc_id: np.array(list(map(doc.words.count, common_words))) / len(doc.words)
        for doc in eligible_docs
    }
    return {
        doc_id: np.append(shares, 1 - shares.sum())
        for doc_id, shares in shares_by_id.items()
    }


def distance(p: np.ndarray, q: np.ndarray) -> float:
    terms = (
        a * math.log2(2 * a / (a + b)) / 2
        for pair in ((p, q), (q, p))
        for a, b in zip(*pair)
        if a > 0
    )
    return math.sqrt(abs(sum(terms)))


def compute_expected_verdicts(rows: list[tuple]) -> dict[int, tuple]:
    copy_counts = Counter(row[1:] for row in rows)
    docs = [measured(*row, copy_counts[row[1:]]) for row in rows]
    verdicts = {}
    for lang in {doc.lang for doc in docs}:
        lang_docs = [doc for doc in docs if doc.lang == lang]
        lang_weight = size(lang_docs) / (size(lang_docs) + 1_000) if lang else 0
        script_reference = get_median_length_shares(
            [doc for doc in docs if doc.is_cyrillic == lang_docs[0].is_cyrillic]
        )
        char_reference = (
            lang_weight * get_median_length_shares(lang_docs)
            + (1 - lang_weight) * script_reference
        )
        shares_by_id = word_shares(lang_docs)
        word_reference = np.average(
            list(shares_by_id.values()),
            0,
            [doc.weight for doc in lang_docs if doc.doc_id in shares_by_id],
        )
        for doc in lang_docs:
            n_words, sampling_noise = len(doc.words), 1 / (
                8 * math.log(2) * len(doc.words)
            )
            char_distance = (
                None
                if doc.characters is None
                else distance(doc.characters, char_reference)
            )
            word_distance = (
                distance(shares_by_id[doc.doc_id], word_reference)
                if lang and doc.doc_id in shares_by_id
                else None
            )
            word_noise = (
                24 * sampling_noise
                if word_distance and shares_by_id[doc.doc_id][:-1].any()
                else 0
            )
            ngrams = [
                tuple(doc.words[start : start + 5]) for start in range(n_words - 4)
            ]
            repeated_positions = {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for offset in range(5)
            }
            failures = {
                "too_short": n_words < 10,
                "repetitive": 5 * len(repeated_positions) > n_words,
                "characters": (char_distance or 0) ** 2 > 0.2**2 + 5 * sampling_noise,
                "common_words": ((word_distance or 0) * lang_weight) ** 2
                > 0.22**2 + word_noise,
            }
            verdicts[doc.doc_id] = (
                char_distance,
                word_distance,
                next(filter(failures.get, failures), None),
            )
    return verdicts


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.usefixtures("jvm_only")
def test_distances_and_verdicts_match_reference_implementation(spark, request, crowded):
    if crowded:
        request.getfixturevalue("without_broadcasts")
    rows = [*ROWS, *CYRILLIC_ROWS, *(WORD_LIST_ROWS if crowded else [])]
    actual = evaluate_quality(documents(spark, rows)).collect()
    expected = compute_expected_verdicts(rows)
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    assert {row.reason for row in actual} == {
        None,
        "too_short",
        "repetitive",
        "characters",
        "common_words",
    }
    for row in actual:
        assert (row.character_distance, row.word_distance, row.reason) == pytest.approx(
            expected[row.doc_id], abs=2e-3
        )
        assert row.kept == (row.reason is None)


def test_input_is_scanned_twice_and_metrics_are_not_self_joined(spark, tmp_path):
    words = WORD_LIST.split()
    zipf_weights = [1 / rank for rank, _ in enumerate(words, 1)]
    texts = [
        " ".join(random.Random(i % 300).choices(words, zipf_weights, k=200))
        for i in range(400)
    ]
    documents(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/texts")
    with actions(spark) as plans:
        evaluate_quality(spark.read.parquet(f"{tmp_path}/texts")).collect()
    assert len(re.findall(r"FileScan .*/texts\]", "\n".join(plans))) == 2
    assert not re.search(r"Join \[document#", "\n".join(plans))
