"""Tests for incremental jobs: out-of-order batches, idempotent replays and recovery from interruptions."""

from datetime import datetime

import pytest

from cardsift.inference import stand_ins
from cardsift.inference.service import CallError, ModelService
from cardsift.plans import ingestion, labels, profiles, scoring
from cardsift.plans.experiment import run_experiment
from cardsift.sources.exports import read_published
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import SchemaError
from tests.awkward import generate_edge_case_tables, reply
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    CallLog,
    assert_matches_sql,
    payment,
    collect_sorted_rows,
    stop_before_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "changes", "batch_of"),
    [
        (
            ingestion.upsert_transaction_corrections,
            "transaction_csv_lines",
            lambda row: int(row["file_name"][5]) % 3,
        ),
        (labels.apply_label_reviews, "label_reviews", lambda row: row["review_id"] % 3),
    ],
)
def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, awkward_dir, tmp_path, job, changes, batch_of
):
    tables = generate_edge_case_tables(seed=1)
    for step, batch_id in enumerate([2, 0, 1, 0]):
        batch_rows = [row for row in tables[changes] if batch_of(row) == batch_id]
        result_df = job(
            spark,
            write_tables(tmp_path / f"step {step}", **tables | {changes: batch_rows}),
            f"{tmp_path}/output",
        )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.upsert_transaction_corrections, "corrected_transactions"),
        (labels.apply_label_reviews, "reviewed_truth"),
        (profiles.merge_profile_updates, "current_profiles"),
        (profiles.refresh_profiles_from_history, "refreshed_profiles"),
        (scoring.score_new_arrivals, "scored_transactions"),
    ],
)
def test_interrupted_job_recovers_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, job, table
):
    with stop_before_commit(table, 2):
        job(spark, awkward_dir, str(tmp_path))
    target_table = Outputs(spark, str(tmp_path)).table(table)
    assert len(target_table.folders) == len(target_table.unused_folders()) == 1
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_dir, str(tmp_path)),
            REFERENCE_SQL_BY_JOB[job],
            awkward_dir,
        )


def test_incremental_load_appends_only_new_rows_to_their_date_partition(
    spark, tmp_path
):
    january = datetime(2025, 1, 30)
    february = datetime(2025, 2, 2)
    first_load = [payment(1, ts=january), payment(2, ts=february)]
    scoring.score_new_arrivals(
        spark,
        write_tables(tmp_path / "first", card_transactions=first_load),
        str(tmp_path),
    )
    existing_files = set(tmp_path.glob("scored_transactions/*/*/*.parquet"))

    next_load = [
        *first_load,
        first_load[1],
        payment(3, ts=january, received_at=february, velocity_24h=9),
    ]
    summary_df = scoring.score_new_arrivals(
        spark,
        write_tables(tmp_path / "next", card_transactions=next_load),
        str(tmp_path),
    )
    assert collect_sorted_rows(summary_df) == [
        (january.date(), 2, 0, 1, 2),
        (february.date(), 1, 0, 0, 1),
    ]
    (new_file,) = (
        set(tmp_path.glob("scored_transactions/*/*/*.parquet")) ^ existing_files
    )
    assert new_file.parent.name == "payment_date=2025-01-30"


def test_new_load_of_same_size_is_merged(spark, tmp_path):
    for txn_id in (1, 2):
        data_dir = write_tables(
            tmp_path / str(txn_id), card_transactions=[payment(txn_id)]
        )
        summary_df = scoring.score_new_arrivals(spark, data_dir, str(tmp_path))
    assert summary_df.first().n == 2


def test_customer_ids_are_reassigned_in_place_without_losing_rows(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    assigned_rows = collect_sorted_rows(
        ingestion.assign_customer_ids(spark, awkward_dir, output_dir)
    )
    with stop_before_commit("card_transactions", 2):
        ingestion.assign_customer_ids(spark, output_dir, output_dir, customers=3)
    assert (
        collect_sorted_rows(
            ingestion.assign_customer_ids(spark, output_dir, output_dir)
        )
        == assigned_rows
    )
    rewritten_df, original_df = (
        read_input(spark, path, "card_transactions")
        for path in (output_dir, awkward_dir)
    )
    assert repr(collect_sorted_rows(rewritten_df.drop("customer_id"))) == repr(
        collect_sorted_rows(original_df.drop("customer_id"))
    )


def test_restarted_experiment_calls_model_only_for_unfinished_version(
    spark, awkward_dir, tmp_path
):
    call_log = CallLog(tmp_path)
    outputs = Outputs(spark, f"{tmp_path}/output")
    score_client = stand_ins.ScoreClient()
    tier_client = stand_ins.TierClient()

    def route_request(request):
        return (
            score_client(request)
            if "Reasons:" in request.prompt
            else tier_client(request)
        )

    model = call_log.watch(ModelService(lambda: route_request, "made-up"))
    with stop_before_commit("replies_v3", 1):
        run_experiment(spark, awkward_dir, outputs.folder, model=model)
    calls_before = len(call_log.calls())
    result_df = run_experiment(spark, awkward_dir, outputs.folder, model=model)

    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[run_experiment], awkward_dir)
    assert (
        len(call_log.calls()) - calls_before
        == outputs.table("predictions_v3").read().count()
    )
    assert outputs.table("confusion_matrices").read().count() == 12
    assert "risk_score" in outputs.table("outcomes_v2").read().columns
    schema = outputs.table("comparison").read().schema
    published_df = read_published(
        spark, outputs.path("comparison/_manifest.json"), schema
    )
    assert (
        len(schema) == 10
        and len(published_df.collect()) == outputs.table("truth").read().count()
    )


def test_failed_calls_have_no_outcome_until_rerun_succeeds(spark, tmp_path):
    call_log = CallLog(tmp_path)
    outputs = Outputs(spark, f"{tmp_path}/output")
    legit_response = reply("LEGIT")
    data_dir = write_tables(
        tmp_path,
        card_transactions=[payment(n, velocity_24h=9 * (n < 5)) for n in range(20)],
    )

    def fail_every_tenth(request):
        if request.request_id % 10 == 0:
            raise CallError("refused", retryable=False)
        return legit_response

    assert collect_sorted_rows(run_experiment(spark, data_dir, outputs.folder))[1] == (
        "v2",
        5,
        15,
        0,
        0,
        0,
    )
    partial_df = run_experiment(
        spark,
        data_dir,
        outputs.folder,
        model=ModelService(lambda: fail_every_tenth, "made-up"),
    )
    assert collect_sorted_rows(partial_df) == [
        ("v1", 0, 14, 0, 4, 2),
        ("v2", 0, 14, 0, 4, 2),
        ("v3", 0, 0, 0, 0, 20),
    ]
    confusion_matrix_df = (
        outputs.table("confusion_matrices")
        .read()
        .filter("model_version = 'v1'")
        .select("cell", "n")
    )
    assert dict(confusion_matrix_df.collect()) == {"TP": 0, "TN": 14, "FP": 0, "FN": 4}
    assert (
        outputs.table("outcomes_v1").read().count() == 18
        and outputs.load("calls_v1")["failed_requests"] == 2
    )
    assert outputs.table("comparison").read().filter("v1_outcome IS NULL").count() == 2

    healthy_model = call_log.watch(
        ModelService(lambda: lambda request: legit_response, "made-up")
    )
    recovered_df = run_experiment(spark, data_dir, outputs.folder, model=healthy_model)
    assert collect_sorted_rows(recovered_df)[:2] == [
        ("v1", 0, 15, 0, 5, 0),
        ("v2", 0, 15, 0, 5, 0),
    ]
    assert (
        call_log.times_sent() == {0: 2, 10: 2}
        and outputs.table("outcomes_v1").read().count() == 20
    )


def test_experiment_validates_input_schemas_before_calling_model(
    spark, awkward_dir, tmp_path
):
    call_log = CallLog(tmp_path)
    for name in ("card_transactions", "customer_profiles"):
        read_input(spark, awkward_dir, name).drop("avg_amount").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with pytest.raises(SchemaError, match="avg_amount"):
        run_experiment(spark, str(tmp_path), model=call_log.watch(stand_ins.TIER_STUB))
    assert call_log.calls() == []
