"""Scalability tests for write volume, shuffles and per-task data size. All data is synthetic."""

import gzip
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from cardsift.inference import stand_ins
from cardsift.inference.replies import ReplyStore
from cardsift.operators import neighbours
from cardsift.operators.skew import lookup_join
from cardsift.plans import classification
from cardsift.plans.experiment import run_experiment
from cardsift.plans.features import score_raw_authorizations
from cardsift.plans.hand_off import record_classification_run
from cardsift.plans.hand_off_sql import LATEST_RUNS
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.tables import Table
from tests.awkward import reply
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    actions,
    assert_matches_sql,
    payment,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    write_tables,
)


@pytest.fixture
def tables():
    """Sixty transactions, of which five come twice and one has no profile."""
    tiers = ("LOW", "MEDIUM", "HIGH")
    payments = [
        payment(
            n, customer_id=min(n, 1), velocity_24h=n % 11, merchant_risk=tiers[n % 3]
        )
        for n in range(60)
    ]
    profile = {
        "profile_id": 1,
        "customer_id": 1,
        "avg_velocity": 1.0,
        "updated_at": datetime(2025, 1, 1),
    }
    return {
        "card_transactions": payments + payments[:5],
        "customer_profiles": [profile],
    }


def test_large_request_exports_are_gzipped_with_same_content(spark, tmp_path, tables):
    data_dir = write_tables(tmp_path, **tables)
    for name, gzip_from in {"plain": 61, "packed": 60}.items():
        classification.render_prompts(
            spark, data_dir, f"{data_dir}/{name}", gzip_from=gzip_from
        )
    for version, request_count in {"v1": 60, "v2": 60, "v3": 59}.items():
        plain = [
            path.read_bytes()
            for path in tmp_path.glob(f"plain/requests/{version}/*/part-*.json")
        ]
        gzipped = [
            path.read_bytes()
            for path in tmp_path.glob(f"packed/requests/{version}/*/part-*.json.gz")
        ]
        lines = sorted(b"".join(plain).splitlines())
        assert (
            len(lines) == request_count
            and sorted(b"".join(map(gzip.decompress, gzipped)).splitlines()) == lines
        )
        assert 5 * sum(map(len, gzipped)) < sum(map(len, plain))


@pytest.fixture
def short_commits(monkeypatch):
    """Lower the stub models' commit batch size so that even small inputs go through the request queue."""
    for version, model in stand_ins.STUBS_BY_VERSION.items():
        monkeypatch.setitem(
            stand_ins.STUBS_BY_VERSION, version, replace(model, requests_per_commit=58)
        )


def assert_requests_are_never_shuffled(plans):
    queue_plans = [plan for plan in plans if " AS pending" in plan]
    batch_plans = [plan for plan in plans if "MapInArrow" in plan]
    assert (
        queue_plans
        and batch_plans
        and not any("Exchange" in plan for plan in queue_plans + batch_plans)
    )


@pytest.mark.usefixtures("short_commits")
def test_recording_run_shuffles_prediction_log_once_and_never_shuffles_requests(
    spark, tmp_path, tables
):
    day = datetime(2025, 2, 1)
    existing_prediction = {
        "prediction_id": 7,
        "transaction_id": 1,
        "model_version": "v1",
        "predicted_at": day,
    }
    ground_truth = {"transaction_id": 1, "true_label": "FRAUD", "labeled_at": day}
    data_dir = write_tables(
        tmp_path,
        **tables,
        recorded_predictions=[existing_prediction] * 2,
        ground_truth=[ground_truth],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), actions(
        spark
    ) as plans:
        result_df = record_classification_run(spark, data_dir)
        assert (
            get_physical_plan(result_df).count("Exchange")
            == get_physical_plan(result_df).count("FileScan")
            == 2
        )
    (append_plan,) = (plan for plan in plans if "monotonically_increasing_id" in plan)
    assert "Exchange" not in append_plan
    assert_requests_are_never_shuffled(plans)
    assert_matches_sql(result_df.drop("prediction_id"), LATEST_RUNS, data_dir)


def test_rows_with_same_id_and_prompt_fields_are_recorded_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        card_transactions=[payment(1, customer_id=5), payment(1, customer_id=None)],
    )
    assert collect_sorted_rows(
        record_classification_run(spark, data_dir).select("model_version", "runs")
    ) == [("v1", 1), ("v2", 1)]


def test_queued_requests_are_not_repartitioned_to_one_task_per_core(
    spark, tmp_path, tables, request
):
    data_dir = write_tables(tmp_path, **tables)
    single_batch_rows = collect_sorted_rows(
        classification.classify_with_hosted_model(spark, data_dir)
    )
    request.getfixturevalue("short_commits")
    with actions(spark) as plans:
        queued_df = classification.classify_with_hosted_model(spark, data_dir)
    assert_requests_are_never_shuffled(plans)
    assert (
        len(single_batch_rows) == 179
        and collect_sorted_rows(queued_df) == single_batch_rows
    )


def test_most_knn_queries_search_only_their_own_cell_on_dense_data(spark, monkeypatch):
    routed_dfs = []
    route = neighbours._to_cells_in_reach
    monkeypatch.setattr(
        neighbours,
        "_to_cells_in_reach",
        lambda *args: routed_dfs.append(route(*args)) or routed_dfs[0],
    )
    point_expr = "array(hash(id, '{0}', 1) / 1e9, hash(id, '{0}', 2) / 1e9) AS point"
    query_df, reference_df = (
        spark.range(size).selectExpr(f"id AS {name}", point_expr.format(name))
        for name, size in (("a", 500), ("b", 20_000))
    )
    nearest_df = neighbours.nearest(
        query_df,
        reference_df,
        [float("inf")] * 2,
        5,
        neighbours.SearchConfig(cell_points=2_000),
    )
    assert nearest_df.count() == 5 * 500 and routed_dfs[0].count() < 500 / 4


def test_resume_queues_pending_requests_without_shuffling(spark, tmp_path, tables):
    call = {
        "call_id": 1,
        "transaction_id": 3,
        "model_version": "v2",
        "called_at": datetime(2025, 2, 1),
    }
    data_dir = write_tables(
        tmp_path, **tables, model_calls=[call | {"response": reply("FRAUD")}]
    )
    model = replace(stand_ins.SCORE_STUB, requests_per_commit=58)
    with actions(spark) as plans:
        result_df = classification.resume_classification(spark, data_dir, model=model)
    assert_requests_are_never_shuffled(plans)
    assert_matches_sql(
        result_df, REFERENCE_SQL_BY_JOB[classification.resume_classification], data_dir
    )


@pytest.mark.parametrize("events", [100, 300])
def test_partition_count_scales_with_authorization_count(spark, tmp_path, events):
    timestamps = (datetime(2025, 1, 1 + n // 24, n % 24) for n in range(events))
    auth_events = [
        {"auth_id": n, "customer_id": n % 7, "ts": ts, "received_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path, auth_events=auth_events)
    with settings(spark, {"spark.cardsift.taskRows": "20"}), actions(spark) as plans:
        result_df = score_raw_authorizations(spark, data_dir)
    shuffles = re.findall(
        r"hashpartitioning\(customer_id#\w+, slice#\w+, (\d+)\), (\w+)", plans[-1]
    )
    assert shuffles == [(str(events // 20), "REPARTITION_BY_NUM")]
    assert_matches_sql(
        result_df, REFERENCE_SQL_BY_JOB[score_raw_authorizations], data_dir
    )


@pytest.mark.usefixtures("short_commits")
def test_experiment_deduplicates_once_for_all_versions(spark, tmp_path, tables):
    data_dir = write_tables(tmp_path, **tables)
    with actions(spark) as plans:
        result_df = run_experiment(spark, data_dir)
    assert_requests_are_never_shuffled(plans)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[run_experiment], data_dir)


def test_experiment_shuffles_each_table_once_into_partitions_sized_by_row_count(
    spark, tmp_path, tables
):
    data_dir = write_tables(tmp_path, **tables)
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.cardsift.taskRows": "10",
    }
    with settings(
        spark, large_data_conf | {"spark.sql.shuffle.partitions": "16"}
    ), actions(spark) as plans:
        result_df = run_experiment(spark, data_dir)
    input_plan, eval_plan = (plan for plan in plans if "SortMergeJoin" in plan)
    shuffle_pattern = (
        r"Exchange hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    # The third shuffle finds each customer's current profile.
    assert (
        re.findall(shuffle_pattern, input_plan) == [("customer_id", "7")] * 2
        and input_plan.count("Exchange") == 3
    )
    assert (
        re.findall(shuffle_pattern, eval_plan) == [("transaction_id", "6")] * 4
        and eval_plan.count("Exchange") == 4
    )
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[run_experiment], data_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("crowded_id", "crowded_key"),
    [("id", "7"), ("id", "NULL"), ("0", "7"), ("NULL", "7")],
)
def test_distinct_lookup_join_deduplicates_and_spreads_hot_key_across_partitions(
    spark, crowded_id, crowded_key
):
    duplicated_df = spark.range(8_000, numPartitions=4).selectExpr("id % 4000 AS id")
    skewed_df = duplicated_df.selectExpr(
        f"if(id % 2 = 0, {crowded_id}, id DIV 4) AS id",
        f"if(id % 2 = 0, {crowded_key}, id % 1000) AS key",
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    with settings(
        spark, {"spark.cardsift.taskRows": "500", "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "id", distinct=True)
        assert (
            max(Counter(joined_df.select(spark_partition_id()).collect()).values())
            < 4_000 / 8
        )
        assert ("Exchange hashpartitioning(id#" in get_physical_plan(joined_df)) == (
            crowded_id != "id"
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.distinct().join(lookup_df, "key", "left")
    )


@pytest.mark.parametrize(("large_from", "is_merged"), [(1, False), (100, True)])
def test_only_small_response_batches_are_compacted(
    spark, tmp_path, tables, monkeypatch, large_from, is_merged
):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 2)
    monkeypatch.setattr(Table, "LARGE_FOLDER_ROWS", large_from)
    reply_store = ReplyStore(
        Outputs(spark), "v2", replace(stand_ins.SCORE_STUB, requests_per_commit=58)
    )
    result = reply_store.answer(
        read_input(spark, write_tables(tmp_path, **tables), "card_transactions")
    )
    assert collect_sorted_rows(
        result.requests.select("transaction_id")
    ) == collect_sorted_rows(spark.range(60))
    assert bool(reply_store.table.unused_folders()) == is_merged


def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 1)
    monkeypatch.setattr(Table, "LARGE_FOLDER_ROWS", 5)
    table = Table(spark, str(tmp_path))
    staged_dirs = []
    for start, end in ((0, 1), (1, 6), (6, 8)):
        batch_df = spark.range(start, end, numPartitions=1)
        staged_dirs.append(table.stage(batch_df))
        table.append_staged(staged_dirs[-1], batch_df.schema, end - start)
        table.merge_appends()
    assert table.unused_folders() == [f"{tmp_path}/{name}" for name in staged_dirs[::2]]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(spark.range(8))


def test_queue_omits_hashes_and_rerun_still_reuses_cached_responses(
    spark, tmp_path, monkeypatch
):
    amounts = (float("nan"), -0.0, None, 12.5)
    data_dir = write_tables(
        tmp_path,
        card_transactions=[
            payment(n, amount=amount) for n, amount in enumerate(amounts)
        ],
    )
    queue_names = iter(("first", "second"))
    monkeypatch.setattr(
        "cardsift.inference.replies.fresh_folder",
        lambda _: f"{tmp_path}/{next(queue_names)}",
    )
    reply_store = ReplyStore(
        Outputs(spark), "v2", replace(stand_ins.SCORE_STUB, requests_per_commit=3)
    )
    first_df, second_df = (
        reply_store.answer(read_input(spark, data_dir, "card_transactions")).requests
        for _ in range(2)
    )
    assert "facts" not in spark.read.parquet(f"{tmp_path}/first").columns
    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and reply_store.table.read().count() == 4
    )
