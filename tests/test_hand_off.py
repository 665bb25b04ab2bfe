"""Tests for the flow from classification to evaluation and publishing. Responses and input files are synthetic."""

import csv
import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from cardsift.inference.service import CallError, ModelService
from cardsift.plans import evaluation, labels, metrics, model_service
from cardsift.plans.hand_off import evaluate_prediction_files, record_classification_run
from cardsift.plans.hand_off_sql import LATEST_RUNS
from cardsift.plans.releases import republish_results
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import INPUT_SCHEMAS, PREDICTION_FILE_SCHEMAS
from tests.awkward import reply
from tests.support import (
    CallLog,
    assert_matches_sql,
    payment,
    collect_sorted_rows,
    stop_before_commit,
    write_table,
    write_tables,
)

NEW_YEAR = datetime(2025, 1, 1)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_run_is_recorded_once_with_ids_above_existing_max(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    output_dir = str(tmp_path)
    with stop_before_commit("recorded_predictions", 2):
        record_classification_run(spark, data_dir, output_dir)
    for _ in range(2):
        assert_matches_sql(
            record_classification_run(spark, data_dir, output_dir).drop(
                "prediction_id"
            ),
            LATEST_RUNS,
            data_dir,
        )

    existing_df, updated_df = (
        read_input(spark, path, "recorded_predictions")
        for path in (data_dir, output_dir)
    )
    new_rows = updated_df.exceptAll(existing_df).collect()
    max_existing_id = max(
        (row.prediction_id for row in existing_df.collect()), default=0
    )
    assert (
        dict(updated_df.dtypes) == INPUT_SCHEMAS["recorded_predictions"]
        and existing_df.exceptAll(updated_df).isEmpty()
    )
    assert len({row.prediction_id for row in new_rows}) == len(new_rows)
    assert all(
        row.prediction_id > max_existing_id and row.predicted_at and row.total_tokens
        for row in new_rows
    )


def test_label_classify_and_evaluate_in_shared_directory(spark, tmp_path):
    transactions = [
        payment(1),
        payment(2, merchant_risk="MEDIUM"),
        payment(3, velocity_24h=9),
        *[payment(4, merchant_risk="HIGH", device_changed=True)] * 2,
    ]
    profile = {
        "profile_id": 1,
        "customer_id": 1,
        "avg_velocity": 1.0,
        "updated_at": NEW_YEAR,
    }
    data_dir = str(tmp_path)
    write_table(tmp_path, "card_transactions", transactions)
    write_table(tmp_path, "customer_profiles", [profile])
    labels.label_ground_truth(spark, data_dir, data_dir)
    record_classification_run(spark, data_dir, data_dir)

    outcomes_df = evaluation.evaluate_predictions(spark, data_dir).select(
        "model_version", "transaction_id", "outcome"
    )
    assert (
        " ".join(outcome for *_, outcome in collect_sorted_rows(outcomes_df))
        == "TN FP FN TP TN TN TP TP TN TN FN TP"
    )
    metrics_df = metrics.classifier_metrics(spark, data_dir).select(
        "model_version", "n", "accuracy", "recall_rate"
    )
    assert collect_sorted_rows(metrics_df) == [
        ("v1", 4, 0.5, 0.5),
        ("v2", 4, 1.0, 1.0),
        ("v3", 4, 0.75, 0.5),
    ]
    assert metrics.threshold_sweep(spark, data_dir).count() == 2 * 101
    assert (
        model_service.token_usage_report(spark, data_dir)
        .filter("level = 'all'")
        .first()
        .calls
        == 12
    )


def test_prediction_log_excludes_failed_calls_and_model_change_starts_new_run(
    spark, tmp_path
):
    call_log = CallLog(tmp_path)
    outputs = Outputs(spark, f"{tmp_path}/output")
    fraud_response = reply("FRAUD")
    ground_truth = [
        {"transaction_id": 1, "true_label": "FRAUD", "labeled_at": NEW_YEAR}
    ]
    data_dir = write_tables(
        tmp_path, card_transactions=[payment(1), payment(2)], ground_truth=ground_truth
    )

    def record_run(client=None):
        model = client and call_log.watch(ModelService(lambda: client, "made-up"))
        latest_df = record_classification_run(
            spark, data_dir, outputs.folder, model=model
        ).filter("model_version = 'v1'")
        return collect_sorted_rows(
            latest_df.select(
                "transaction_id", "classification", "fresh", "runs", "outcome"
            )
        )

    def fail_second_transaction(request):
        if request.request_id == 2:
            raise CallError("refused", retryable=False)
        return fraud_response

    assert record_run() == [(1, "LEGIT", True, 1, "FN"), (2, "LEGIT", True, 1, None)]
    assert record_run(fail_second_transaction) == [
        (1, "FRAUD", True, 2, "TP"),
        (2, "LEGIT", False, 1, None),
    ]
    assert outputs.load("calls_v1")["failed_requests"] == 1
    assert record_run(lambda request: fraud_response) == [
        (1, "FRAUD", True, 2, "TP"),
        (2, "FRAUD", True, 2, None),
    ]
    assert call_log.times_sent() == {1: 2, 2: 4}
    assert collect_sorted_rows(
        metrics.classifier_metrics(spark, outputs.folder).select("accuracy")
    ) == [(1.0,), (1.0,)]


def test_external_prediction_files_are_read_with_per_version_schemas(spark, tmp_path):
    csv_by_version = {
        "v1": '1," say ""no"",\\\nor é",7,,9,0.1\n',
        "v2": "1,40,fraud,,1,2,3\n" * 2,
        "v3": '2,,5,"",A | B,1,2,3\n',
    }
    for version, text in csv_by_version.items():
        (tmp_path / version).write_text(
            ",".join(PREDICTION_FILE_SCHEMAS[version]) + f"\n{text}"
        )
    (tmp_path / "truth.csv").write_text("transaction_id,true_label\r\n1,FRAUD\r\n")
    assert collect_sorted_rows(
        evaluate_prediction_files(spark, str(tmp_path), truth="truth.csv")
    ) == [
        ("v1", 1, ' say "no",\\\nor é', None, None, 7, None, 9, "FRAUD", "FN"),
        *[("v2", 1, "fraud", 40, None, 1, 2, 3, "FRAUD", "TP")] * 2,
        ("v3", 2, None, 5, "A | B", 1, 2, 3, None, None),
    ]

    (tmp_path / "renamed").write_text(
        (tmp_path / "v1").read_text().replace("context_usage_pct", "other")
    )
    for mismatched_file in ("v2", "renamed"):
        with pytest.raises(Exception, match="header"):
            evaluate_prediction_files(
                spark, str(tmp_path), truth="truth.csv", v1=mismatched_file
            )


def test_interrupted_publish_leaves_last_release_readable_without_cardsift(
    spark, awkward_dir, tmp_path
):
    def count_published_rows(manifest_path: str) -> int:
        (file_location,) = json.loads((tmp_path / manifest_path).read_text())[
            "fileLocations"
        ]
        paths = [Path(unquote(urlparse(uri).path)) for uri in file_location["URIs"]]
        return sum(len(list(csv.DictReader(path.open(newline="")))) for path in paths)

    changes = {
        row.table_name: row
        for row in republish_results(spark, awkward_dir, str(tmp_path)).collect()
    }
    assert all(
        count_published_rows(row.location) == row.rows_after for row in changes.values()
    )
    with stop_before_commit("truth", 3):
        republish_results(spark, awkward_dir, str(tmp_path))
    assert (
        count_published_rows(changes["truth"].location)
        == changes["truth"].rows_after
        != changes["truth"].rows_before
    )
    assert (
        count_published_rows(changes["comparison"].location)
        == changes["comparison"].rows_before
    )
