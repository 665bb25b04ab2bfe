"""Tests for the document-to-packed-sequence pipeline and for jobs run on the sample tables."""

import json
import zlib
from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from cardsift.llm import jobs
from cardsift.llm.packing import assemble_sequences
from tests.llm.corpus import (
    documents,
    replace_words,
    junk,
    edge_case_rows,
    prose,
    token_ids,
    unpacked,
)
from tests.support import collect_sorted_rows


def write_input_folder(spark, input_dir, rows, benchmark_text: str) -> str:
    docs_df = documents(spark, rows, ["score", "kept", "row"])
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    docs_df.selectExpr("doc_id", "int(doc_id < 150) AS quality").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_drops_its_target_documents_and_remainder_is_packed(spark, tmp_path):
    clean_texts = {i: prose(i, 80 + i) for i in range(150)} | {None: prose(999, 3_000)}
    german_texts = {-i: prose(-i, lang="de") for i in range(1, 40)}
    benchmark_text = prose(-1_000, 30)
    bad_rows_by_stage = {
        "quality_classifier": [(200 + i, junk(i)) for i in range(40)],
        "quality_rules": [
            (300, prose(300, lang="de")),
            (301, f"{prose(301, 160)} {prose(301, 20)}"),
        ],
        "near_duplicates": [
            (400, clean_texts[7]),
            (401, replace_words(clean_texts[90], 2, 1)),
            (3, clean_texts[3]),
        ],
        "decontamination": [
            (500, f"{prose(500)} {replace_words(benchmark_text, 3, 1)}")
        ],
    }
    remaining_bad_rows = [row for rows in bad_rows_by_stage.values() for row in rows]
    input_dir = write_input_folder(
        spark,
        tmp_path,
        [
            *clean_texts.items(),
            *((*row, "de") for row in german_texts.items()),
            *remaining_bad_rows,
        ],
        benchmark_text,
    )
    clean_texts |= german_texts

    docs_df = original_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for stage_name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, input_dir).write.parquet(f"{input_dir}/{stage_name}")
        docs_df = spark.read.parquet(f"{input_dir}/{stage_name}")
        if stage_name in bad_rows_by_stage:
            remaining_bad_rows = remaining_bad_rows[
                len(bad_rows_by_stage[stage_name]) :
            ]
            assert docs_df.schema == original_df.schema
            assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
                map(str, [*clean_texts, *dict(remaining_bad_rows)])
            )

    pieces = docs_df.orderBy("piece").collect()
    for doc_id, text in clean_texts.items():
        ids = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        assert unpacked(ids) == token_ids(jobs.PACKING_TOKENIZER, text)
    assert all(
        len(unpacked(row.ids)) <= jobs.SEQUENCE_LENGTH
        for row in assemble_sequences(docs_df).collect()
    )


def test_fully_filtered_corpus_produces_empty_output(spark, tmp_path):
    input_dir = write_input_folder(
        spark, tmp_path, [(1, None, None), (None, "", "en")], ""
    )
    assert corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").collect() == []
    assert list(
        json.loads((tmp_path / "out/stage_rows.json").read_text()).values()
    ) == [2, 2, 0, 0, 0, 0]


def test_quality_stages_handle_empty_input_and_no_trusted_documents(spark, tmp_path):
    input_dir = write_input_folder(spark, tmp_path, edge_case_rows(), "")
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    assert collect_sorted_rows(
        corpus_pipeline.keep_predicted_good(spark, docs_df, input_dir)
    ) == collect_sorted_rows(docs_df)
    for stage in (corpus_pipeline.keep_predicted_good, corpus_pipeline.keep_typical):
        assert stage(spark, docs_df.limit(0), input_dir).collect() == []


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_typical, [0, 1, 2, 3, 4, 5, 7, 13]),
        (corpus_pipeline.keep_one_per_group, [10]),
        (corpus_pipeline.keep_uncontaminated, [8]),
    ],
)
def test_downstream_filters_evaluate_full_text_of_edge_case_rows(
    spark, tmp_path, stage, dropped
):
    longest_text_suffix = edge_case_rows()[8][1][-300:]
    input_dir = write_input_folder(
        spark, tmp_path, edge_case_rows(), longest_text_suffix
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_rows = [
        row for index, row in enumerate(edge_case_rows()) if index not in dropped
    ]
    assert collect_sorted_rows(stage(spark, docs_df, input_dir)) == collect_sorted_rows(
        documents(spark, expected_rows, docs_df.columns[3:])
    )
    assert stage(spark, docs_df.limit(0), input_dir).collect() == []


def test_packing_preserves_all_token_ids_of_edge_case_rows(spark, tmp_path):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_rows(), ["ids", "offset"]), str(tmp_path)
    )
    actual_counts = Counter(
        (piece.doc_id, token)
        for piece in pieces_df.collect()
        for token in unpacked(piece.ids)
    )
    expected_tokens = (
        (doc_id, token)
        for doc_id, text in edge_case_rows()
        for token in token_ids(jobs.PACKING_TOKENIZER, text)
    )
    assert actual_counts == Counter(expected_tokens)


def test_run_resumes_after_failure_and_restarts_when_inputs_change(
    spark, tmp_path, monkeypatch
):
    input_dir = write_input_folder(spark, tmp_path, [(1, "a"), (2, "b")], "")
    output_dir = f"{tmp_path}/out"
    stage_calls = []

    def keep_odd_ids(spark, docs_df, sf_dir):
        stage_calls.append("first")
        return docs_df.where("doc_id % 2 = 1")

    def fail_once(spark, docs_df, sf_dir):
        stage_calls.append("second")
        if len(stage_calls) == 2:
            raise ConnectionError
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_odd_ids), ("second", fail_once)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, input_dir, output_dir)
    assert corpus_pipeline.run(
        spark, input_dir, output_dir
    ).count() == 1 and stage_calls == ["first", "second", "second"]

    documents(spark, [(3, "c")], ["score", "kept", "row"]).write.parquet(
        f"{input_dir}/documents.parquet", "append"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir, output_dir).select("doc_id")
    ) == [(1,), (3,)]


def test_stage_output_is_plain_parquet_and_is_recomputed_if_incomplete(
    spark, tmp_path, monkeypatch
):
    input_dir = write_input_folder(spark, tmp_path, [(1, "a"), (2, "b")], "")
    output_dir = tmp_path / "out"
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, docs_df, sf_dir: docs_df)]
    )

    def run_and_get_stage_dir():
        assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == 2
        return (
            output_dir
            / json.loads((output_dir / "stage_folders.json").read_text())["only"]
        )

    first_stage_dir = run_and_get_stage_dir()
    assert spark.read.parquet(str(first_stage_dir)).count() == 2 and not list(
        output_dir.rglob("_commits")
    )
    (first_stage_dir / "_SUCCESS").unlink()
    assert run_and_get_stage_dir() != first_stage_dir and first_stage_dir.exists()


def test_classifier_predictions_match_held_out_labels(spark, sample_dir):
    scored_pdf = (
        jobs.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert all(
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in held_out_pdf.doc_id
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.95


def test_stored_shards_and_token_blocks_match_sample_documents(
    spark, sample_dir, tmp_path
):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    shards_df = jobs.balanced_shards(
        spark, sample_dir, output_dir=str(tmp_path)
    ).select("doc_id", "text_crc32")
    assert dict(shards_df.collect()) == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    token_counts_df = jobs.token_blocks(
        spark, sample_dir, output_dir=str(tmp_path)
    ).select("doc_id", "n_tokens")
    assert dict(token_counts_df.collect()) == {
        doc_id: len(token_ids(jobs.STORE_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
