"""Tests for the quality rules and quality classifier. Low-quality texts are deliberately corrupted."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from cardsift.llm import quality_classifier as classifier
from cardsift.llm.jobs_sql import BASE_MEASURES
from cardsift.llm.quality_rules import (
    BASE_COLUMNS,
    drop_divergent,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    FUNCTION_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    junk,
    edge_case_rows,
    prose,
    query_duckdb,
)
from tests.support import assert_same_rows, collect_sorted_rows

HIGH_QUALITY_ROWS = [(i, prose(i, 40 + i)) for i in range(300)]
LOW_QUALITY_ROWS = [(i, junk(i)) for i in range(300, 400)]


def test_jensen_shannon_distance_for_equal_disjoint_and_overlapping_histograms(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.5, 0.5, 0.0], [0.0, 0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, math.sqrt(0.5)])


@pytest.mark.usefixtures("jvm_only")
def test_rules_compute_exact_metrics_and_reject_only_per_language_outliers(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(1, 20_000)} {prose(1, 7)}",
        f"{prose(2, 90)} {prose(2, 10)}",
        prose(3, 9) + "\n1 2 3",
    ]
    german_rows = [(500 + i, prose(i, lang="de"), "de") for i in range(60)]
    mislabeled_rows = [
        (600, prose(1, lang="de"), "en"),
        (601, junk(0), None),
        (602, junk(0), "rare"),
    ]
    mislabeled_rows.append((603, "# " * 4 + prose(4, 7)))
    docs_df = documents(
        spark,
        [
            *HIGH_QUALITY_ROWS,
            *LOW_QUALITY_ROWS[:8],
            *enumerate(texts, 400),
            *german_rows,
            *mislabeled_rows,
        ],
    )
    evaluated_df = evaluate_quality(docs_df)

    assert_same_rows(
        evaluated_df.select("doc_id", *BASE_COLUMNS, "base_failed").collect(),
        query_duckdb(docs_df, BASE_MEASURES),
    )
    assert dict(
        evaluated_df.filter("NOT kept").select("doc_id", "reason").collect()
    ) == {
        **dict.fromkeys([300, 301, 302, 304, 305, 306, 601, 602], "characters"),
        **dict.fromkeys([303, 307, 404], "repetitive"),
        **dict.fromkeys([400, 401, 402, 403, 405, 407], "too_short"),
        600: "common_words",
    }


@pytest.mark.usefixtures("without_broadcasts")
def test_rules_preserve_columns_of_edge_case_rows_and_handle_empty_input(spark):
    duplicate_text_rows = [
        (700, prose(1, lang="de"), "en"),
        (700, prose(1, lang="de"), None),
        (701, junk(0), None),
    ]
    docs_df = documents(
        spark,
        [*HIGH_QUALITY_ROWS[:40], *edge_case_rows(), *duplicate_text_rows],
        ["kept", "document", "words", "n_chars"],
    )
    expected_rows = [
        *HIGH_QUALITY_ROWS[:40],
        edge_case_rows()[6],
        *edge_case_rows()[8:-1],
        duplicate_text_rows[1],
    ]
    assert collect_sorted_rows(drop_divergent(docs_df)) == collect_sorted_rows(
        documents(spark, expected_rows, docs_df.columns[3:])
    )
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_rules_reject_only_corrupted_non_latin_text_at_any_corpus_size(spark):
    def generate_unsegmented_text(seed: int, first_code_point: int) -> str:
        rng = random.Random(seed)
        return " ".join(
            "".join(chr(first_code_point + rng.randrange(40)) for _ in range(18)) + "。"
            for _ in range(40)
        )

    rows, corrupted_ids = list(HIGH_QUALITY_ROWS), set()
    for n_docs, first_code_point in {10: 0x4E00, 100: 0x0E01, 1_000: 0xAC00}.items():
        rows += [
            (
                100 * n_docs + i,
                generate_unsegmented_text(i, first_code_point),
                f"l{n_docs}",
            )
            for i in range(n_docs)
        ]
        rows += [
            (
                -n_docs,
                generate_unsegmented_text(-1, first_code_point).replace(
                    "。", "$#@" * 5
                ),
                f"l{n_docs}",
            )
        ]
        rows += [(-n_docs - 1, " ".join(map(str, range(1_000, 1_040))), f"l{n_docs}")]
        corrupted_ids |= {-n_docs, -n_docs - 1}
    rows += [
        (500, generate_unsegmented_text(0, 0x10D0), None),
        (501, generate_unsegmented_text(-2, 0x4E00), "en"),
    ]
    assert {
        row.doc_id
        for row in evaluate_quality(documents(spark, rows)).filter("NOT kept").collect()
    } == corrupted_ids


def test_rules_use_character_distribution_when_lang_column_is_missing(spark):
    docs_df = documents(spark, [*HIGH_QUALITY_ROWS[:40], LOW_QUALITY_ROWS[0]]).drop(
        "lang"
    )
    assert sorted(drop_divergent(docs_df).collect()) == HIGH_QUALITY_ROWS[:40]


def test_heavy_duplication_does_not_skew_reference_distribution(spark):
    german_rows = [(500 + i, prose(i, lang="de"), "de") for i in range(60)]
    exact_duplicates = [(1_000 + i, prose(7, 90), "de") for i in range(90)]
    near_duplicates = [
        (2_000 + i, replace_words(junk(0), 4, i), "de") for i in range(90)
    ]
    rows = [*HIGH_QUALITY_ROWS, *german_rows, *exact_duplicates, *near_duplicates]
    kept_by_id = dict(
        evaluate_quality(documents(spark, rows)).select("doc_id", "kept").collect()
    )
    assert kept_by_id == {row[0]: row[0] < 1_000 for row in rows}


def test_short_text_without_common_words_is_rejected_even_if_function_words_are_long(
    spark,
):
    def lengthen_function_words(text: str) -> str:
        return " ".join(
            f"{word}lainen" if word in FUNCTION_WORDS["en"] else word
            for word in text.split()
        )

    # A synthetic language whose function words all have more than five letters.
    synthetic_lang_rows = [
        (500 + i, lengthen_function_words(prose(i)), "xx") for i in range(60)
    ]
    keywords = " ".join(
        [word for word in prose(900, 200).split() if len(word) > 4][:50]
    )
    evaluated_df = evaluate_quality(
        documents(
            spark,
            [
                *HIGH_QUALITY_ROWS,
                *synthetic_lang_rows,
                (900, keywords, "en"),
                (901, keywords, "xx"),
            ],
        )
    )
    assert collect_sorted_rows(
        evaluated_df.filter("NOT kept").select("doc_id", "reason")
    ) == [(doc_id, "common_words") for doc_id in (900, 901)]


def test_classifier_learns_prior_and_detects_low_quality_from_positive_labels_only(
    spark,
):
    trusted_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*range(0, 300, 3), 0, None, -5]], "doc_id bigint"
    )
    model, _ = classifier.fit_quality_model(
        documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS), trusted_df, 250
    )
    assert model.prior == pytest.approx(0.75, abs=0.04)

    good_rows, bad_rows = (
        [(doc_id, generate_text(doc_id)) for doc_id in range(1_000, 1_040)]
        for generate_text in (prose, junk)
    )
    docs_df = documents(spark, [*good_rows, *bad_rows], ["features", "score", "row"])
    assert collect_sorted_rows(
        classifier.drop_low_quality(docs_df, model)
    ) == collect_sorted_rows(documents(spark, good_rows, docs_df.columns[3:]))

    scored_rows = classifier.score_quality(
        documents(spark, edge_case_rows(), ["features", "Score"]), model
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert (
        len(scored_rows) == len(edge_case_rows())
        and scores[None] == scores[""]
        and scores[edge_case_rows()[8][1]] > 0.5
    )
    assert all(
        0 <= row.score == scores[row.text] <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )


def test_trusted_documents_define_positive_class_even_as_minority(spark):
    docs_df = documents(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    model, features_df = classifier.fit_quality_model(
        docs_df, docs_df.filter("doc_id >= 350")
    )
    accepted_df = classifier.with_scores(features_df, model).filter("predicted = 1")
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(range(300, 400))


def test_classifier_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, HIGH_QUALITY_ROWS)
    model, features_df = classifier.fit_quality_model(
        docs_df, docs_df.filter("doc_id % 3 = 0")
    )
    assert classifier.with_scores(features_df, model).filter("predicted = 0").isEmpty()


@pytest.mark.parametrize("rows", [[], LOW_QUALITY_ROWS[:3]])
def test_classifier_without_trusted_documents_keeps_all_rows_with_neutral_score(
    spark, rows
):
    docs_df = documents(spark, rows)
    model, _ = classifier.fit_quality_model(docs_df, docs_df.limit(0))
    assert collect_sorted_rows(
        classifier.score_quality(docs_df, model).select("score", "predicted")
    ) == [(0.5, 1)] * len(rows)
