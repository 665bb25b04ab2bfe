"""Tests for quality classifier features and training. Low-quality texts are synthetic and deliberately corrupted."""

import math
import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsift.llm import quality_classifier as classifier
from cardsift.llm.lexicon import Lexicon
from cardsift.llm.ngrams import TextBatch
from cardsift.llm.quality_features import (
    CHARACTER_CLASSES,
    SURFACE_FEATURES,
    extract_features,
)
from tests.llm.corpus import documents, replace_words, junk, edge_case_rows, prose


def gibberish(seed: int) -> str:
    """Return prose with lowercase letters replaced by random consonants, so only lexical features can detect it."""
    rng, replacements = random.Random(seed), {}

    def scramble_word(match: re.Match) -> str:
        return replacements.setdefault(
            match[0], "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(match[0])))
        )

    return re.sub("[a-z]+", scramble_word, prose(seed))


def form_by_hand(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    if not words:
        return [0] * len(SURFACE_FEATURES)
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    return [
        *(
            sum(char in class_chars for char in text) / len(text)
            for class_chars in CHARACTER_CLASSES.values()
        ),
        len(words) / len(text),
        sum(map(str.isalpha, words)) / len(words),
        math.log1p(len(set(words))) / math.log1p(len(words)),
        sum(word == next_word for word, next_word in pairwise(words)) / len(words),
        1 - len(set(trigrams)) / len(trigrams) if trigrams else 0,
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        len(lines) / len(words),
    ]


def compute_expected_ngrams(text: str) -> list[list]:
    text_bytes, words = text.encode(), text.split()
    return [
        [
            text_bytes[start : start + 4]
            for start in range(len(text_bytes) - 3)
            if words
        ],
        words,
        list(pairwise(words)),
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("aaB1.$é日  \n\t ")) | st.text(), min_size=1, max_size=6
    )
)
def test_batch_features_match_per_text_features(texts):
    features = extract_features(
        TextBatch(pa.array(["skipped", *texts])[1:]),
        np.zeros(len(texts), np.int64),
        Lexicon(),
    )
    assert features[:, : len(SURFACE_FEATURES)] == pytest.approx(
        np.array(list(map(form_by_hand, texts))), abs=1e-6
    )


def test_oov_rates_use_leave_one_out_over_deduplicated_trusted_texts(spark):
    rows = [
        *((i, prose(i % 30)) for i in range(45)),
        *edge_case_rows(),
        (99, gibberish(1)),
    ]
    docs_df = documents(spark, rows)
    _, features_df = classifier.fit_quality_model(
        docs_df, docs_df.filter("doc_id < 20 OR doc_id BETWEEN 30 AND 44")
    )

    expected = []
    for text in (text or "" for _, text in rows):
        other_trusted_ngrams = [
            compute_expected_ngrams(prose(i)) for i in range(20) if prose(i) != text
        ]
        vocabularies = [
            set().union(*ngram_lists)
            for ngram_lists in zip(*other_trusted_ngrams, strict=True)
        ]
        ngrams_with_vocab = zip(
            compute_expected_ngrams(text), vocabularies, strict=True
        )
        expected.append(
            [
                sum(ngram not in vocab for ngram in ngrams) / max(len(ngrams), 1)
                for ngrams, vocab in ngrams_with_vocab
            ]
        )
    actual = np.array(
        [row.features[len(SURFACE_FEATURES) :] for row in features_df.collect()]
    )
    assert np.sort(actual, axis=0) == pytest.approx(np.sort(expected, axis=0), abs=0.01)


def test_rejects_well_formed_gibberish_and_keeps_near_duplicates_of_trusted_texts(
    spark,
):
    good_rows = [
        *((i, prose(i)) for i in range(600)),
        *((-i, replace_words(prose(3), 2, i)) for i in range(1, 30)),
    ]
    docs_df = documents(
        spark, [*good_rows, *((1_000 + i, gibberish(i)) for i in range(20))]
    )
    model, features_df = classifier.fit_quality_model(
        docs_df, docs_df.filter("doc_id BETWEEN 0 AND 249")
    )
    rejected_df = classifier.with_scores(features_df, model).filter("predicted = 0")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(
        range(1_000, 1_020)
    )

    unseen_df = documents(spark, [(0, gibberish(5_000)), (1, prose(5_000))])
    assert dict(
        classifier.score_quality(unseen_df, model)
        .select("doc_id", "predicted")
        .collect()
    ) == {0: 0, 1: 1}


def test_predictions_match_independent_full_batch_gradient_descent(spark, monkeypatch):
    monkeypatch.setattr(classifier, "_COLLECTED_TASKS", 0)
    corrupted_rows = [(-i, (junk, gibberish)[i % 5 == 0](i)) for i in range(1, 101)]
    docs_df = documents(spark, [*((i, prose(i)) for i in range(400)), *corrupted_rows])
    model, features_df = classifier.fit_quality_model(
        docs_df, docs_df.filter("doc_id BETWEEN 0 AND 149")
    )
    rows = classifier.with_scores(features_df, model).collect()
    hinge_features = [
        [
            max((row.features[feature_index] - threshold) / scale, 0)
            for feature_index, threshold, scale in model.edges
        ]
        for row in rows
    ]
    design_matrix = np.column_stack([np.tanh(hinge_features), np.ones(len(rows))])
    is_trusted = np.array([0 <= row.doc_id < 150 for row in rows])

    def compute_risks(weights: np.ndarray) -> np.ndarray:
        scores = 1 / (1 + np.exp(-design_matrix @ weights))
        mean_trusted_score = scores[is_trusted].mean(axis=0)
        negative_risk = scores.mean(axis=0) - model.prior * mean_trusted_score
        return (
            model.prior * (1 - mean_trusted_score)
            + np.maximum(negative_risk, 0)
            + (weights**2).sum(axis=0) * 0.1 / 150 / 2
        )

    weights, perturbations = np.zeros((design_matrix.shape[1], 1)), 1e-5 * np.eye(
        design_matrix.shape[1]
    )
    for _ in range(1_500):
        weights -= (
            2
            * (
                compute_risks(weights + perturbations)
                - compute_risks(weights - perturbations)
            )[:, None]
            / 2e-5
        )
    assert [row.predicted for row in rows] == (
        design_matrix @ weights >= 0
    ).ravel().tolist()
    assert compute_risks(np.array([*model.weights, model.bias])) == pytest.approx(
        compute_risks(weights)[0], abs=2e-3
    )


def test_quartiles_and_risk_use_all_rows_regardless_of_trusted_sample_size(
    spark, monkeypatch
):
    rows = [
        *((i, prose(i)) for i in range(1_500)),
        *((-i, junk(4 * i)) for i in range(1, 400)),
    ]
    outlier_rows = [(2_000 + i, prose(i).upper()) for i in range(8)]
    docs_df = documents(spark, rows + outlier_rows)
    trusted_df = docs_df.filter("doc_id BETWEEN 0 AND 999")
    model, features_df = classifier.fit_quality_model(
        docs_df, trusted_df, sample_rows=100
    )

    features = np.array([row.features for row in features_df.collect()])
    for feature_index, threshold, scale in model.edges[len(model.edges) // 2 :]:
        assert threshold == pytest.approx(
            np.quantile(features[:, feature_index], 0.75 if scale > 0 else 0.25),
            abs=1e-4,
        )

    per_row_cells = classifier._build_design_matrix(model.edges, features), np.ones(
        len(features)
    )
    monkeypatch.setattr(classifier, "_cells", lambda *_: per_row_cells)
    per_row_model, _ = classifier.fit_quality_model(
        docs_df, trusted_df, sample_rows=100
    )
    scores = np.array(
        features_df.select(
            model.score("features"), per_row_model.score("features")
        ).collect()
    )
    assert scores[:, 0] == pytest.approx(scores[:, 1], abs=1e-3)
