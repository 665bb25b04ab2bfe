"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, failures and restarts."""

import re
from datetime import datetime, timedelta

import pytest

from cardsift.inference import stand_ins
from cardsift.plans import shared_sql as sql
from cardsift.sources.inputs import read_inputs, stream_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.tables import open_table
from cardsift.streaming.authorizations import stream_live_features
from cardsift.streaming.predictions import stream_outcomes, stream_token_rate
from cardsift.streaming.runner import Pace
from cardsift.streaming.transactions import (
    score_stream,
    stream_classify_transactions,
    stream_hourly_risk_counts,
    stream_profile_memory,
    stream_score_transactions,
)
from tests.awkward import generate_edge_case_tables
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    CallLog,
    actions,
    assert_matches_sql,
    connect_duckdb,
    payment,
    collect_sorted_rows,
    stop_before_commit,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NUM_FILES = 4
ARRIVAL_ORDER_COLUMNS = {
    "card_transactions": ("received_at", "transaction_id"),
    "auth_events": ("received_at", "auth_id"),
    "recorded_predictions": ("predicted_at", "prediction_id"),
    "ground_truth": ("labeled_at", "transaction_id"),
    "model_calls": ("called_at", "call_id"),
}


def write_stream_files(data_dir, parts, in_order=True) -> str:
    """Split the edge-case tables into NUM_FILES parts, in arrival or random order, and write the given parts."""
    tables = generate_edge_case_tables(seed=1)
    write_table(data_dir, "customer_profiles", tables["customer_profiles"])
    for name, sort_columns in ARRIVAL_ORDER_COLUMNS.items():
        rows = (
            sorted(
                tables[name], key=lambda row: [row[column] for column in sort_columns]
            )
            if in_order
            else tables[name]
        )
        for part in parts:
            write_table(
                data_dir,
                name,
                rows[
                    len(rows) * part // NUM_FILES : len(rows) * (part + 1) // NUM_FILES
                ],
                part,
            )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "stopped_table", "in_order"),
    [
        (stream_classify_transactions, "streamed_replies_v2", False),
        (stream_hourly_risk_counts, "late_transactions", True),
        (stream_hourly_risk_counts, "recent_transactions", False),
        (stream_profile_memory, "habit_tallies", False),
        (stream_live_features, "recent_events", True),
        (stream_live_features, "recent_events", False),
        (stream_outcomes, "outcomes", True),
        (stream_outcomes, "recent_labels", False),
        (stream_token_rate, "token_rate_ids", False),
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, tmp_path, job, stopped_table, in_order
):
    data_dir = write_stream_files(tmp_path / "data", range(NUM_FILES - 1), in_order)
    output_dir = str(tmp_path / "output")
    with stop_before_commit(stopped_table, 2):
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH)
    write_stream_files(tmp_path / "data", [NUM_FILES - 1], in_order)
    assert_matches_sql(
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH),
        REFERENCE_SQL_BY_JOB[job],
        data_dir,
    )
    assert_matches_sql(
        job(spark, data_dir, output_dir), REFERENCE_SQL_BY_JOB[job], data_dir
    )


@pytest.mark.parametrize(
    "job", [stream_hourly_risk_counts, stream_profile_memory, stream_token_rate]
)
def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, tmp_path, job
):
    data_dir = write_stream_files(tmp_path / "data", [0, 1])
    output_dir = tmp_path / "output"
    job(spark, data_dir, str(output_dir), pace=ONE_FILE_PER_BATCH)
    for commit_file in list(output_dir.glob("_checkpoints/*/commits/*1*")):
        commit_file.unlink()
    write_stream_files(tmp_path / "data", [2, 3])
    assert_matches_sql(
        job(spark, data_dir, str(output_dir)), REFERENCE_SQL_BY_JOB[job], data_dir
    )


@pytest.mark.parametrize(
    "unrecorded",
    [["_checkpoints/*/commits"], ["_checkpoints/*/commits", "*/_spark_metadata"]],
)
@pytest.mark.usefixtures("as_if_huge")
def test_scoring_interrupted_before_or_after_sink_commit_matches_batch(
    spark, tmp_path, unrecorded
):
    data_dir = write_stream_files(tmp_path / "data", [0, 1], in_order=False)
    output_dir = tmp_path / "output"
    stream_score_transactions(spark, data_dir, str(output_dir), pace=ONE_FILE_PER_BATCH)
    for commit_file in [
        path
        for log_pattern in unrecorded
        for path in output_dir.glob(f"{log_pattern}/*1*")
    ]:
        commit_file.unlink()
    write_stream_files(tmp_path / "data", [2, 3], in_order=False)
    for trigger in (ONE_FILE_PER_BATCH, Pace()):
        result_df = stream_score_transactions(
            spark, data_dir, str(output_dir), pace=trigger
        )
        assert_matches_sql(
            result_df, REFERENCE_SQL_BY_JOB[stream_score_transactions], data_dir
        )


@pytest.mark.parametrize("knows_history", [True, False])
@pytest.mark.usefixtures("as_if_huge")
def test_score_stream_uses_stream_static_join_without_shuffling_profiles(
    spark, tmp_path, knows_history
):
    data_dir = write_stream_files(tmp_path / "data", range(NUM_FILES))
    history_df, profiles_df = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    stream_df = stream_input(spark, data_dir, "card_transactions")
    writer = score_stream(
        stream_df, profiles_df, history=history_df if knows_history else None
    ).writeStream
    query = writer.trigger(availableNow=True).start(
        f"{tmp_path}/scored", checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    plan, _, _ = query._jsq.explainInternal(False).partition("== Initial Plan ==")
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Bucketed: true" in plan
        and "Aggregate" not in plan
    )
    assert ("lane#" in plan) == knows_history and spark.catalog.listTables() == []
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/scored"),
        REFERENCE_SQL_BY_JOB[stream_score_transactions],
        data_dir,
    )


@pytest.mark.parametrize(
    ("job", "feed", "column"),
    [
        (stream_hourly_risk_counts, "card_transactions", "ts"),
        (stream_live_features, "auth_events", "customer_id"),
        (stream_outcomes, "recorded_predictions", "transaction_id"),
    ],
)
def test_out_of_order_record_rescans_source_with_predicate_pushdown(
    spark, tmp_path, job, feed, column
):
    for part, month in enumerate([12, 1]):
        timestamps = dict.fromkeys(
            ["ts", "received_at", "predicted_at", "labeled_at"],
            datetime(2025, month, 1),
        )
        for name in ARRIVAL_ORDER_COLUMNS:
            write_table(
                tmp_path,
                name,
                [payment(part, auth_id=part, prediction_id=part, **timestamps)],
                part,
            )
    with actions(spark) as plans:
        job(spark, str(tmp_path), pace=ONE_FILE_PER_BATCH)
    pushed_filters = re.findall(
        rf"/{feed}\.parquet\],.*PushedFilters: (.*), ReadSchema", "\n".join(plans)
    )
    assert pushed_filters and all(
        f"GreaterThanOrEqual({column}," in filters for filters in pushed_filters
    )


def test_redelivered_transaction_is_sent_to_model_once(spark, tmp_path):
    call_log = CallLog(tmp_path)
    data_dir = write_stream_files(tmp_path / "data", range(NUM_FILES), in_order=False)
    result_df = stream_classify_transactions(
        spark,
        data_dir,
        model=call_log.watch(stand_ins.SCORE_STUB),
        pace=ONE_FILE_PER_BATCH,
    )
    assert call_log.times_sent() == {
        row.transaction_id: 1 for row in result_df.collect()
    }


def test_late_transactions_are_written_to_side_output_once(
    spark, awkward_dir, tmp_path
):
    stream_hourly_risk_counts(spark, awkward_dir, str(tmp_path))
    late_df = Outputs(spark, str(tmp_path)).table("late_transactions").read()
    assert_matches_sql(
        late_df,
        f"FROM {sql.TRANSACTIONS} WHERE received_at > ts + INTERVAL 24 HOURS",
        awkward_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hourly_counts_deduplicate_out_of_order_records_after_state_eviction(
    spark, tmp_path
):
    june = datetime(2025, 6, 1)
    for part, transactions in enumerate(
        [[payment(1)], [payment(2, ts=june)], [payment(1), payment(3)]]
    ):
        write_table(tmp_path, "card_transactions", transactions, part)
    result_df = stream_hourly_risk_counts(
        spark, str(tmp_path), str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert collect_sorted_rows(result_df) == [
        (payment(1)["ts"], "LEGIT", 2, 20_000),
        (june, "LEGIT", 1, 10_000),
    ]
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/recent_transactions")
        .read()
        .select("transaction_id")
    ) == [(2,)]


def test_live_features_deduplicate_events_after_state_eviction(spark, tmp_path):
    start = datetime(2025, 1, 1)

    def make_event(auth_id, offset_hours, device_id, customer_id=1, delay_hours=0):
        event_time = start + timedelta(hours=offset_hours)
        timestamps = {
            "ts": event_time,
            "received_at": event_time + timedelta(hours=delay_hours),
        }
        return {
            "auth_id": auth_id,
            "customer_id": customer_id,
            "device_id": device_id,
            **timestamps,
        }

    batches = [
        [make_event(1, 0, "a"), make_event(2, 1, "a", customer_id=None)],
        [
            make_event(1, 0, "a"),
            make_event(3, 24, ""),
            make_event(4, 2, "z", delay_hours=25),
            make_event(5, 300, None),
        ],
        [
            make_event(1, 0, "a"),
            make_event(6, 301, "b"),
            make_event(7, 300.5, "b", delay_hours=1),
        ],
    ]
    for part, events in enumerate(batches):
        write_table(tmp_path, "auth_events", events, part)
    result_df = stream_live_features(
        spark, str(tmp_path), str(tmp_path), pace=ONE_FILE_PER_BATCH
    )

    expected = [
        (1, 1, False),
        (3, 2, False),
        (5, 1, False),
        (6, 2, True),
        (7, 2, False),
    ]
    assert collect_sorted_rows(result_df.drop("customer_id")) == expected
    assert collect_sorted_rows(
        open_table(spark, f"{tmp_path}/recent_events").read().select("auth_id")
    ) == [(5,), (6,), (7,)]
    rejected_df = (
        open_table(spark, f"{tmp_path}/set_aside_events")
        .read()
        .select("auth_id", "reason")
    )
    assert collect_sorted_rows(rejected_df) == [(2, "no_customer"), (4, "late")]


def test_outcome_join_evicts_state_that_can_no_longer_match(spark, tmp_path):
    for part in range(4):
        event_time = datetime(2025, 1, 1) + part * timedelta(days=100)
        prediction = {
            "prediction_id": part,
            "transaction_id": part,
            "model_version": "v1",
            "predicted_at": event_time,
        }
        write_table(tmp_path, "recorded_predictions", [prediction], part)
        write_table(
            tmp_path,
            "ground_truth",
            [{"transaction_id": part, "labeled_at": event_time}],
            part,
        )
    result_df = stream_outcomes(
        spark, str(tmp_path), str(tmp_path), pace=ONE_FILE_PER_BATCH
    )

    assert (
        result_df.count()
        == len(
            connect_duckdb(tmp_path)
            .sql(REFERENCE_SQL_BY_JOB[stream_outcomes])
            .fetchall()
        )
        == 4
    )
    for state_table in ("recent_predictions", "recent_labels"):
        assert collect_sorted_rows(
            open_table(spark, f"{tmp_path}/{state_table}")
            .read()
            .select("transaction_id")
        ) == [(3,)]


def test_out_of_order_label_joins_prediction_evicted_from_state(
    spark, tmp_path, caplog
):
    january = datetime(2025, 1, 1)
    december = datetime(2025, 12, 1)
    prediction = {
        "prediction_id": 1,
        "transaction_id": 1,
        "model_version": "v1",
        "predicted_at": january,
    }
    write_table(
        tmp_path, "recorded_predictions", [{**prediction, "classification": "LEGIT"}], 0
    )
    write_table(
        tmp_path, "ground_truth", [{"transaction_id": 2, "labeled_at": december}], 0
    )
    write_table(
        tmp_path,
        "ground_truth",
        [{"transaction_id": 1, "true_label": "FRAUD", "labeled_at": january}],
        1,
    )
    result_df = stream_outcomes(
        spark, str(tmp_path), str(tmp_path), pace=ONE_FILE_PER_BATCH
    )
    assert (
        collect_sorted_rows(result_df) == [(1, 1, "v1", "FRAUD", "LEGIT", "FN")]
        and "out of order" in caplog.text
    )
