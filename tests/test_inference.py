"""Tests for model inference: request payloads, retries, rate limits and response parsing.

The responses, gateway URL and token in these tests are fake.
"""

import io
import json
import time
import urllib.error
from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from cardsift.inference import stand_ins
from cardsift.inference.calls import run_inference
from cardsift.inference.hosted import HttpClient, get_configured_model
from cardsift.inference.replies import ReplyStore
from cardsift.inference.service import CallError, ModelService, Request, parse_reply
from cardsift.operators.classification import parse_replies
from cardsift.operators.rows import repeated
from cardsift.plans import classification
from cardsift.sources.outputs import Outputs
from cardsift.streaming.transactions import stream_classify_transactions
from tests.awkward import RESPONSES, reply
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    CallLog,
    actions,
    assert_matches_sql,
    payment,
    collect_sorted_rows,
    settings,
    stop_before_commit,
    write_tables,
)

GATEWAY_URL = "https://gateway.invalid/label"
LEGIT = reply("LEGIT")
PROFILE = {
    "profile_id": 1,
    "customer_id": 987654,
    "avg_amount": 10.0,
    "updated_at": datetime(2025, 1, 1),
}


def create_transaction_ids_df(spark, count):
    return spark.range(count).toDF("transaction_id")


def test_parse_replies_normalizes_in_order_and_never_derives_total_tokens(spark):
    cases = {
        reply(" fraud\n"): ("FRAUD", 137),
        reply("**FRAUD**"): ("FRAUD", 137),
        reply("** fraud **"): (" FRAUD ", 137),
        reply("straße."): ("STRASSE.", 137),
        reply("\u3000legit\u0085", usage={"inputTokens": 7, "outputTokens": 3}): (
            "LEGIT",
            0,
        ),
        reply(5): (None, 137),
        reply("FRAUD") + "}": (None, 0),
        '{"id": 1, "id": 2, ' + reply("FRAUD")[1:]: ("FRAUD", 137),
        reply("FRAUD")[:-1] + ', "usage": {"totalTokens": 9}}': ("FRAUD", 9),
        '{"id": 1, "id": 2, ' + reply("FRAUD")[1:-1]: (None, 0),
    }
    parsed = parse_replies(
        spark.createDataFrame([(response,) for response in cases], "response string")
    ).collect()
    assert {
        row.response: (row.classification, row.total_tokens) for row in parsed
    } == cases


def test_live_and_logged_replies_parse_identically(spark):
    for logged in parse_replies(
        spark.createDataFrame([(text,) for text in RESPONSES], "response string")
    ).collect():
        if logged.reply_text is None:
            with pytest.raises(CallError, match="no text"):
                parse_reply(logged.response)
        else:
            tokens = (logged.input_tokens, logged.output_tokens, logged.total_tokens)
            assert parse_reply(logged.response) == (logged.reply_text, *tokens)


def test_live_and_exported_requests_match_and_omit_ids(spark, tmp_path):
    log = CallLog(tmp_path)
    transactions = [
        payment(
            123456,
            customer_id=987654,
            merchant_id=555555,
            amount=1e7,
            card_present=None,
        )
    ] * 2
    folder = write_tables(
        tmp_path, card_transactions=transactions, customer_profiles=[PROFILE]
    )
    model = log.watch(
        ModelService(lambda: lambda request: LEGIT, name="vendor/model:1")
    )
    results = classification.classify_with_hosted_model(
        spark, folder, model=model
    ).collect()
    classification.render_prompts(spark, folder, folder)

    assert sorted((row.model_version, row.model) for row in results) == [
        (v, model.name) for v in ("v1", "v2", "v3")
    ]
    exported = [
        json.loads(line)
        for path in tmp_path.glob("requests/v?/*/part-*.json")
        for line in path.open()
    ]
    assert [request.pop("transaction_id") for request in exported] == [123456] * 3
    assert sorted(map(json.dumps, exported)) == sorted(
        json.dumps(call["body"]) for call in log.calls()
    )
    for request in exported:
        ((role, (content,)),) = (message.values() for message in request["messages"])
        assert role == "user" and request["inferenceConfig"] == {
            "temperature": 0,
            "maxTokens": 5,
        }
        assert "\namount: 10000000.00\n" in content["text"]
        assert not any(
            identifier in content["text"]
            for identifier in ("123456", "987654", "555555")
        )


def test_label_comes_from_reply_and_repeated_collect_makes_no_extra_calls(
    spark, tmp_path
):
    log = CallLog(tmp_path)
    fraud_reply = json.loads(reply("fraud"))
    folder = write_tables(tmp_path, card_transactions=[payment(1), payment(1)])
    model = log.watch(ModelService(lambda: lambda request: fraud_reply, "made-up"))
    result = classification.classify_with_rules(spark, folder, model=model)
    assert (
        collect_sorted_rows(result)
        == collect_sorted_rows(result)
        == [(1, 0, "FRAUD", "", 130, 5, 137)] * 2
    )
    assert log.times_sent() == {1: 1}


def test_transactions_without_profile_are_quarantined_or_raise_in_strict_mode(
    spark, tmp_path
):
    log = CallLog(tmp_path)
    model = log.watch(stand_ins.SCORE_STUB)
    transactions = [
        payment(1, customer_id=987654),
        payment(2, customer_id=5),
        payment(3, customer_id=None),
    ]
    folder = write_tables(
        tmp_path, card_transactions=transactions, customer_profiles=[PROFILE]
    )
    with pytest.raises(classification.MissingProfileError):
        classification.classify_with_profiles(spark, folder, model=model, strict=True)
    assert log.calls() == []

    classification.classify_with_profiles(spark, folder, folder, model=model)
    assert log.times_sent() == {1: 1}
    assert collect_sorted_rows(
        Outputs(spark, folder).table("without_profile").read().select("transaction_id")
    ) == [(2,), (3,)]


def test_resume_resends_at_most_the_uncommitted_batch(spark, awkward_dir, tmp_path):
    log = CallLog(tmp_path)
    model = log.watch(stand_ins.SCORE_STUB, requests_per_commit=120)
    resume = partial(
        classification.resume_classification,
        spark,
        awkward_dir,
        f"{tmp_path}/output",
        model=model,
    )
    with stop_before_commit("replies_v2", 3):
        resume()
    committed = (
        ReplyStore(Outputs(spark, f"{tmp_path}/output"), "v2", model)
        .table.read()
        .collect()
    )
    result = resume()

    assert_matches_sql(
        result, REFERENCE_SQL_BY_JOB[classification.resume_classification], awkward_dir
    )
    call_counts = log.times_sent()
    assert set(call_counts) == {
        row.transaction_id for row in result.where("NOT reused").collect()
    }
    assert committed and all(call_counts[row.transaction_id] == 1 for row in committed)
    assert 0 < Counter(call_counts.values())[2] <= model.requests_per_commit
    assert (
        collect_sorted_rows(resume()) == collect_sorted_rows(result)
        and log.times_sent() == call_counts
    )


def test_rerun_sends_only_failed_requests(spark, tmp_path):
    log = CallLog(tmp_path)
    folder = write_tables(
        tmp_path,
        card_transactions=[payment(txn_id) for txn_id in (-100, -99, 2, 10, 11, 11)],
    )
    classification.infer_with_retries(
        spark, folder, folder, model=log.watch(stand_ins.FLAKY_STUB)
    ).collect()
    assert log.times_sent() == {-100: 3, -99: 3, 2: 2, 10: 1, 11: 1}
    assert collect_sorted_rows(
        Outputs(spark, folder)
        .table("failed_requests_v1")
        .read()
        .select("transaction_id")
    ) == [(-100,)]

    for model, expected_failures in (
        (stand_ins.FLAKY_STUB, 1),
        (stand_ins.TIER_STUB, 0),
    ):
        result = classification.infer_with_retries(
            spark, folder, folder, model=log.watch(model)
        ).collect()
        assert (len(result), sum(row.failed for row in result)) == (
            5,
            expected_failures,
        )
    assert log.times_sent() == {-100: 7, -99: 3, 2: 2, 10: 1, 11: 1}


@pytest.mark.parametrize(("limit", "per_task"), [(2, 1), (5, 2), (3, 8)])
def test_concurrent_calls_stay_within_the_limit(spark, tmp_path, limit, per_task):
    log = CallLog(tmp_path)
    stub_model = ModelService(lambda: lambda request: LEGIT, "made-up")
    model = log.watch(
        stub_model,
        seconds_per_call=0.04,
        max_concurrent_calls=limit,
        calls_per_task=per_task,
    )
    assert (
        len(
            run_inference(
                create_transaction_ids_df(spark, 60), lit("?"), model
            ).collect()
        )
        == 60
    )
    calls = log.calls()
    peak_concurrency = max(
        sum(other["start"] <= call["start"] < other["end"] for other in calls)
        for call in calls
    )
    assert min(per_task, limit) <= peak_concurrency <= limit


@pytest.mark.parametrize(
    "quota", [{"requests_per_minute": 1_200}, {"tokens_per_minute": 1_200 * 15}]
)
def test_rate_limits_apply_across_all_tasks(spark, tmp_path, quota):
    log = CallLog(tmp_path)
    stub_model = ModelService(lambda: lambda request: LEGIT, "made-up")
    model = log.watch(stub_model, max_concurrent_calls=4, calls_per_task=2, **quota)
    run_inference(create_transaction_ids_df(spark, 40), lit("x" * 40), model).collect()
    start_times = [call["start"] for call in log.calls()]
    assert max(start_times) - min(start_times) >= (40 - 2) / 20 - 0.1


def test_non_retryable_error_is_not_retried_and_consecutive_failures_abort_job(spark):
    def reject_request(request):
        raise CallError("malformed", retryable=False)

    model = ModelService(
        lambda: reject_request,
        "made-up",
        max_concurrent_calls=1,
        max_failures_in_a_row=5,
    )
    (failed_row,) = run_inference(
        create_transaction_ids_df(spark, 1), lit("?"), model
    ).collect()
    assert (failed_row.classification, failed_row.attempts, failed_row.error) == (
        None,
        1,
        "CallError: malformed",
    )
    with pytest.raises(Exception, match="failed 5 requests in a row"):
        run_inference(create_transaction_ids_df(spark, 9), lit("?"), model).collect()


def test_http_client_posts_request_with_bearer_token(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-real-token")
    http_requests = []

    def send(http_request, timeout):
        http_requests.append(http_request)
        return io.BytesIO(reply("LEGIT").encode())

    request = Request(1, "Is it fraud?", 0, 5)
    assert HttpClient(GATEWAY_URL, "MADE_UP_TOKEN", send=send)(request) == reply(
        "LEGIT"
    )
    assert (http_requests[0].full_url, json.loads(http_requests[0].data)) == (
        GATEWAY_URL,
        request.body(),
    )
    assert http_requests[0].get_header("Authorization") == "Bearer not-a-real-token"


@pytest.mark.parametrize(
    ("status", "retryable"), [(429, True), (503, True), (400, False), (403, False)]
)
def test_http_client_marks_only_transient_errors_as_retryable(status, retryable):
    def send(http_request, timeout):
        raise urllib.error.HTTPError(
            GATEWAY_URL, status, "no", {"Retry-After": "7"}, None
        )

    with pytest.raises(CallError) as exc_info:
        HttpClient(GATEWAY_URL, send=send)(Request(1, "?", 0, 5))
    assert (exc_info.value.retryable, exc_info.value.retry_after) == (retryable, 7)


def test_hosted_model_is_built_from_spark_config(spark):
    assert get_configured_model(spark) is None
    with settings(
        spark,
        {
            "spark.cardsift.model.url": GATEWAY_URL,
            "spark.cardsift.model.requestsPerMinute": "90",
        },
    ):
        model = get_configured_model(spark)
    assert model.requests_per_minute == 90 and isinstance(model.connect(), HttpClient)


def test_rows_report_stub_model_when_no_hosted_model_is_configured(spark, awkward_dir):
    results = classification.classify_with_hosted_model(spark, awkward_dir).toPandas()
    budget = (
        classification.forecast_token_budget(spark, awkward_dir)
        .toPandas()
        .set_index("model_version")
    )
    assert (
        set(results.model) == {"stand-in"}
        and not results.duplicated(["transaction_id", "model_version"]).any()
    )
    assert (
        results.groupby("model_version").input_tokens.sum().to_dict()
        == budget.input_tokens.to_dict()
    )


def test_failed_calls_are_reported_and_never_stored_as_predictions(spark, tmp_path):
    log = CallLog(tmp_path)
    outputs = Outputs(spark, f"{tmp_path}/output")
    folder = write_tables(
        tmp_path, card_transactions=[payment(txn_id) for txn_id in [*range(30), 10, 11]]
    )

    def fail_every_tenth(request):
        if request.request_id % 10 == 0:
            raise CallError("refused", retryable=False)
        return LEGIT

    failing_model = ModelService(lambda: fail_every_tenth, "made-up")
    first_run = classification.classify_model_only(
        spark, folder, outputs.folder, model=failing_model
    )
    assert Counter(row.classification for row in first_run.collect()) == {
        "LEGIT": 28,
        None: 4,
    }
    assert (
        outputs.table("predictions_v1").read().count() == 28
        and outputs.load("calls_v1")["failed_requests"] == 3
    )

    healthy_model = log.watch(ModelService(lambda: lambda request: LEGIT, "made-up"))
    second_run = classification.classify_model_only(
        spark, folder, outputs.folder, model=healthy_model
    )
    assert [row.classification for row in second_run.collect()] == ["LEGIT"] * 32
    assert (
        log.times_sent() == {0: 1, 10: 1, 20: 1}
        and outputs.table("failed_requests_v1").read().isEmpty()
    )


@pytest.mark.parametrize(
    "job",
    [
        classification.resume_classification,
        classification.infer_with_retries,
        stream_classify_transactions,
    ],
)
def test_stub_replies_are_not_reused_for_real_model(spark, tmp_path, job):
    folder = write_tables(tmp_path, card_transactions=[payment(11), payment(12)])
    assert [row.classification for row in job(spark, folder, folder).collect()] == [
        "LEGIT"
    ] * 2
    fraud_reply = reply("FRAUD")
    result = job(
        spark,
        folder,
        folder,
        model=ModelService(lambda: lambda request: fraud_reply, "made-up"),
    )
    assert [row.classification for row in result.collect()] == ["FRAUD"] * 2


def test_updated_transaction_is_reclassified(spark, tmp_path):
    log = CallLog(tmp_path)
    output_dir = f"{tmp_path}/output"
    for velocity in (1, 9):
        transactions = [payment(1), payment(2, velocity_24h=velocity)]
        folder = write_tables(tmp_path / str(velocity), card_transactions=transactions)
        result = classification.classify_with_rules(
            spark, folder, output_dir, model=log.watch(stand_ins.SCORE_STUB)
        )
    assert collect_sorted_rows(result.select("transaction_id", "classification")) == [
        (1, "LEGIT"),
        (2, "SUSPICIOUS"),
    ]
    assert log.times_sent() == {1: 1, 2: 2}


def test_hosted_run_respects_retry_after_and_rate_limit_and_caches_replies(
    spark, tmp_path
):
    request_log = tmp_path / "posts"
    throttle_marker = tmp_path / "throttled"

    def send(http_request, timeout):
        (message,) = json.loads(http_request.data)["messages"]
        with request_log.open("a") as log_file:
            print(
                json.dumps([time.time(), message["content"][0]["text"]]), file=log_file
            )
        if not throttle_marker.exists():
            throttle_marker.touch()
            raise urllib.error.HTTPError(
                GATEWAY_URL, 429, "slow down", {"Retry-After": "1"}, None
            )
        return io.BytesIO(LEGIT.encode())

    limits = {
        "max_concurrent_calls": 1,
        "requests_per_minute": 600,
        "backoff_seconds": 0,
    }
    model = ModelService(
        partial(HttpClient, GATEWAY_URL, send=send), name="gateway", **limits
    )
    transactions = [
        payment(txn_id, customer_id=987654, amount=float(txn_id)) for txn_id in range(4)
    ]
    folder = write_tables(
        tmp_path, card_transactions=transactions, customer_profiles=[PROFILE]
    )
    first_run, second_run = (
        classification.classify_with_hosted_model(
            spark, folder, folder, model=model
        ).collect()
        for _ in range(2)
    )

    prediction_counts = Counter(
        (row.model_version, row.model, row.classification) for row in first_run
    )
    assert prediction_counts == {
        (version, "gateway", "LEGIT"): 4 for version in ("v1", "v2", "v3")
    }
    assert sorted(first_run) == sorted(second_run) and Counter(
        row.attempts for row in first_run
    ) == {1: 11, 2: 1}
    times, prompts = zip(
        *map(json.loads, request_log.read_text().splitlines()), strict=True
    )
    assert len(prompts) == 13 and prompts[0] == prompts[1] and times[1] - times[0] >= 1
    assert all(later - earlier >= 0.2 for earlier, later in zip(times, times[3:]))


def test_model_name_is_required_and_replies_are_cached_per_model(spark, tmp_path):
    with pytest.raises(TypeError, match="name"):
        ModelService(stand_ins.TierClient)
    with pytest.raises(ValueError, match="needs a name"):
        ModelService(stand_ins.TierClient, " ")
    folder = write_tables(tmp_path, card_transactions=[payment(1)])
    for name, label in {"vendor/a": "LEGIT", "vendor-a": "FRAUD"}.items():
        model = ModelService(
            lambda response=reply(label): lambda request: response, name
        )
        assert (
            classification.classify_model_only(spark, folder, folder, model=model)
            .first()
            .classification
            == label
        )


@pytest.mark.parametrize(
    "job", [classification.classify_model_only, classification.classify_with_rules]
)
def test_first_run_scans_features_once_without_joins_and_observes_failure_count(
    spark, sample_dir, job
):
    with actions(spark) as plans:
        job(spark, sample_dir)
    row_count, calls, predictions = plans
    assert (
        "ReadSchema: struct<>" in row_count
        and "CollectMetrics" in calls
        and "card_transactions" not in predictions
    )
    assert (
        "Join" not in calls + predictions
        and (calls + predictions).count("Exchange") == 1
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_profiles_are_aggregated_and_joined_once_for_all_results(
    spark, sample_dir, tmp_path, threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}), actions(
        spark
    ) as plans:
        prediction_count = len(
            classification.classify_with_profiles(
                spark, sample_dir, str(tmp_path)
            ).collect()
        )
    (join_plan,) = (
        plan for plan in plans if "customer_profiles" in plan or "Join" in plan
    )
    assert (
        join_plan.count("customer_profiles.parquet")
        == join_plan.count("functions=[partial_max")
        == 1
    )
    outputs = Outputs(spark, str(tmp_path))
    expected = {
        "with_profile": prediction_count,
        "without_profile": outputs.table("without_profile").read().count(),
    }
    assert outputs.load("profile_counts") == expected


def test_rerun_expands_cached_reply_to_current_duplicate_count(spark, tmp_path):
    log = CallLog(tmp_path)
    for copies in (3, 2):
        folder = write_tables(
            tmp_path / str(copies),
            card_transactions=[payment(1), payment(copies)] * copies,
        )
        result = classification.classify_with_rules(
            spark, folder, str(tmp_path), model=log.watch(stand_ins.SCORE_STUB)
        )
        assert Counter(row.transaction_id for row in result.collect()) == {
            1: copies,
            copies: copies,
        }
    assert log.times_sent() == {1: 1, 2: 1, 3: 1}


def test_large_repeat_counts_are_spread_across_partitions(spark):
    df = repeated(
        spark.sql("VALUES (1, 1L), (2, 400001L), (3, 100000L) AS t(id, copies)"),
        "copies",
        400_001,
    )
    counts = (
        df.withColumn("task", spark_partition_id())
        .groupBy("id")
        .agg(F.count("*"), count_distinct("task") > 1)
    )
    assert collect_sorted_rows(counts) == [
        (1, 1, False),
        (2, 400_001, True),
        (3, 100_000, False),
    ]
