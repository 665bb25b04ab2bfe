"""Tests for license detection. The notices are synthetic and worded differently from the training data."""

import re
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from cardsift.llm.license_templates import RESTRICTIONS, TEMPLATES
from cardsift.llm.licenses import classify_paragraphs, fit_license_model, scan_licenses
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("jvm_only")

PARAGRAPHS = {
    "The code on this page may be used under the MIT license.": "mit",
    "# Permission is hereby granted, free of charge, to any person": "mit",
    "We distribute this package under the Apache License 2.0, see NOTICE.": "apache",
    "Use of this source code is governed by a BSD-style license.": "bsd",
    "THIS!! WORK!! IS!! LICENSED!! UNDER!! THE!! GNU!! GENERAL!! PUBLIC!! LICENSE!!": "gpl",
    "This library comes under the GNU Lesser General Public License v2.1 or later.": "lgpl",
    "// SPDX-License-Identifier: AGPL-3.0-only": "agpl",
    "Covered by the Mozilla Public License.": "mpl",
    "Photo by Ann Example, CC BY 4.0.": "cc-by",
    "Content is shared under CC BY-SA 4.0 unless otherwise noted.": "cc-by-sa",
    "Our articles carry a Creative Commons Attribution-NonCommercial 4.0 licence.": "cc-by-nc",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "Creative Commons Attribution-Share Alike 3.0": "cc-by-sa",
    "Creative Commons Attribution-NoDerivs 3.0": "cc-by-nd",
    "Creative Commons Attribution Non-Commercial 4.0": "cc-by-nc",
    "Licensed under GPLv3.": "gpl",
    "Released under the GPL.": "gpl",
    "Licensed under CC0.": "public-domain",
    f"Copyright (c) 2031 Example. All rights reserved.\n\n{TEMPLATES['bsd'][-1]}:": "bsd",
    "The engine grew to 1600 cc by 1972.": "unknown",
    "This work is licensed under the Example Community License, version 3.": "unknown",
    "Released under the zlib License.": "unknown",
    "The trucker lost the license after a night at MIT.": "unknown",
    "The general public has a right to know which Apache helicopters fly.": "unknown",
    "Seats on the right are all reserved.": "unknown",
    "We moved from the Apache 2.0 web server last year.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(
            spark,
            [*((doc_id, prose(doc_id)) for doc_id in range(80)), *edge_case_rows()],
        )
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    rows = [
        (doc_id, f"{prose(doc_id)}\n{line}\n{prose(-doc_id)}")
        for doc_id, line in enumerate(PARAGRAPHS)
    ]
    scanned = scan_licenses(documents(spark, rows), model).orderBy("doc_id").collect()
    assert (
        dict(zip(PARAGRAPHS, (row.license for row in scanned), strict=True))
        == PARAGRAPHS
    )


def reference_score(model, line: str) -> tuple[str, float, float, bool]:
    def extract_ngrams(text: str) -> tuple[set[str], set[str]]:
        words = re.findall("[a-z0-9]+", text.lower())
        return set(words), set(map(" ".join, pairwise(words)))

    unigrams, bigrams = extract_ngrams(line)
    odds = np.exp(
        np.sum(
            [
                model.biases,
                *(
                    model.weights[ngram]
                    for ngram in model.weights.keys() & (unigrams | bigrams)
                ),
            ],
            0,
        )
    )
    family = model.classes[odds.argmax()]
    probability = odds.max() / odds.sum()
    similarity = 0
    if (unigrams | bigrams).isdisjoint(RESTRICTIONS.get(family, ())):
        for _, template in map(extract_ngrams, TEMPLATES.get(family, ())):
            similarity = max(
                similarity,
                len(bigrams & template) / min(len(template), max(len(bigrams), 7)),
            )
    return family, probability, similarity, probability >= 0.5 and similarity >= 0.75


def test_findings_match_reference_scores(spark, model):
    lines = [
        *(line for line in PARAGRAPHS if "\n" not in line),
        *prose(1, 300).splitlines(),
    ]
    findings = classify_paragraphs(
        documents(spark, list(enumerate(lines))), model, everything=True
    ).collect()
    for doc_id, line in enumerate(lines):
        family, probability, similarity, confirmed = reference_score(model, line)
        other_findings = {
            row.family: row for row in findings if row.document.doc_id == doc_id
        }
        finding = other_findings.pop(family)
        assert (finding.similarity, finding.confirmed) == (
            pytest.approx(similarity),
            confirmed,
        ), line
        assert not any(other.confirmed for other in other_findings.values()), line
        # A line that also resembles another family is rescored without that family's words; the top score is kept.
        assert (
            probability - 1e-6
            <= finding.probability
            <= (1 if other_findings else probability + 1e-6)
        ), line


def test_probability_ties_resolve_to_first_notice(spark, model):
    saturated_model = replace(
        model,
        weights={
            ngram: [99 * weight for weight in row]
            for ngram, row in model.weights.items()
        },
    )
    notices = [
        "Released under the MIT License.",
        "Released under the GNU General Public License.",
    ]
    df = documents(
        spark, list(enumerate(["\n\n".join(notices), "\n\n".join(reversed(notices))]))
    )
    result_df = scan_licenses(df, saturated_model).select(
        "doc_id", "license", "probability", "families"
    )
    assert collect_sorted_rows(result_df) == [
        (0, "mit", 1, "gpl,mit"),
        (1, "gpl", 1, "gpl,mit"),
    ]


def test_restricted_notices_are_not_classified_as_cc_by(spark, model):
    names = [
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0",
        "Licensed under CC BY",
        "CC BY 4.0",
    ]
    restrictions = [
        "NC",
        "ND",
        "SA",
        "NonCommercial",
        "(non-commercial use only)",
        "No Derivatives",
        "and share alike",
    ]
    notices = [
        f"{name} {restriction}" for name in names for restriction in restrictions
    ]
    scanned = scan_licenses(documents(spark, list(enumerate(notices))), model).collect()
    assert [row.text for row in scanned if "cc-by" in row.families.split(",")] == []


def test_counts_multiline_notices_once_and_detects_multiple_notices_per_line(
    spark, model
):
    expected = {
        "Released under the GNU General\nPublic License.": ("gpl", 1),
        "Released under the MIT\r\nLicense.": ("mit", 1),
        " * Under the GNU\n * Lesser\n * General\n * Public License, version 3": (
            "lgpl",
            1,
        ),
        "Content is shared under CC BY-\nSA 4.0.": ("cc-by-sa", 1),
        "Released under the MIT License or the Apache License, Version 2.0.": (
            "apache,mit",
            2,
        ),
        "Code: GNU General Public License. Text: CC BY-SA 4.0. Logo: all rights reserved.": (
            "cc-by-sa,gpl,proprietary",
            3,
        ),
        "Shared under CC BY-NC-SA 4.0.": ("cc-by-nc", 1),
        f"{prose(1, 30)} Permission\nis hereby granted, free of charge, to any person": (
            "mit",
            1,
        ),
        "We moved from the Apache\n2.0 web server last year.": ("", 0),
    }
    scanned = scan_licenses(
        documents(spark, list(enumerate(expected))), model
    ).collect()
    assert {row.text: (row.families, row.n_notices) for row in scanned} == expected


def test_confirmation_requires_template_match_and_prefilter_preserves_notices(
    spark, model
):
    templates = [text for texts in TEMPLATES.values() for text in texts]
    df = documents(
        spark,
        [
            (0, "Mozilla, MPL"),
            (1, "\n".join([*PARAGRAPHS, *templates, prose(1, 2_000)])),
        ],
    )
    unfiltered_df = classify_paragraphs(df, model, everything=True)
    filtered_df = classify_paragraphs(df, model)
    mention = unfiltered_df.filter("document.doc_id = 0").first()
    assert (mention.family, mention.probability > 0.5, mention.confirmed) == (
        "mpl",
        True,
        False,
    )
    assert collect_sorted_rows(
        unfiltered_df.filter("confirmed")
    ) == collect_sorted_rows(filtered_df.filter("confirmed"))


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_rows_are_scanned_independently_on_full_text(spark, model):
    two_notices = (
        f"Released under the MIT License.\n{prose(3, 20_000)} All rights reserved."
    )
    df = documents(
        spark,
        [*edge_case_rows(), *[(None, two_notices)] * 2, (9_100, "CC0 1.0")],
        ["document", "License"],
    )
    scanned_df = scan_licenses(df, model)
    assert collect_sorted_rows(
        scanned_df.select(df.columns[:-1])
    ) == collect_sorted_rows(df.drop("License"))
    detected_df = scanned_df.filter(
        "license != 'unknown' OR probability IS NOT NULL"
    ).select("doc_id", "families", "n_notices")
    assert collect_sorted_rows(detected_df) == [
        (9_100, "public-domain", 1),
        *[(None, "mit,proprietary", 2)] * 2,
    ]


def test_custom_license_family_can_be_trained_on_empty_corpus(spark):
    custom_model = fit_license_model(
        documents(spark, []), {**TEMPLATES, "house": ("Example Community License",)}
    )
    assert scan_licenses(documents(spark, []), custom_model).collect() == []
    assert (
        scan_licenses(
            documents(spark, [(1, "See the Example Community License.")]), custom_model
        )
        .first()
        .license
        == "house"
    )
