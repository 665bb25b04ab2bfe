"""Tests for joining findings back to their source documents."""

import pytest

from cardsift.llm import frames
from cardsift.llm.frames import join_findings, document_key, unwrap_rows, wrap_rows
from cardsift.sources.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("without_broadcasts", "jvm_only")
@pytest.mark.parametrize(
    "most_sifted", [frames.MAX_SIFTED_KEYS, 0], ids=["sifted", "shuffled"]
)
def test_join_findings_matches_correct_documents_without_broadcast(
    spark, monkeypatch, most_sifted
):
    monkeypatch.setattr(frames, "MAX_SIFTED_KEYS", most_sifted)
    rows = [
        *((doc_id, prose(doc_id, 5)) for doc_id in range(200)),
        *[(7, "again")] * 100,
        *edge_case_rows(),
    ]
    keyed_df = wrap_rows(
        documents(spark, rows, ["maybe", "block", "lane"]),
        document_key().alias("document"),
    )
    findings_df = (
        keyed_df.filter("nvl(row.doc_id % 7, 0) = 0")
        .selectExpr("document", "true AS found")
        .distinct()
    )

    joined_df = unwrap_rows(join_findings(keyed_df, materialize(findings_df)), "found")
    expected_df = unwrap_rows(keyed_df).selectExpr(
        "*", "nullif(nvl(doc_id % 7, 0) = 0, false) AS found"
    )
    assert joined_df.columns == expected_df.columns and collect_sorted_rows(
        joined_df
    ) == collect_sorted_rows(expected_df)
