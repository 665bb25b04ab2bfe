"""Tests for adaptive rate limiting and concurrent batches, using fake services and responses."""

import time
from collections import deque
from dataclasses import replace
from functools import partial
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from cardsift.inference import stand_ins
from cardsift.inference.calls import run_inference
from cardsift.inference.pacing import AdaptiveRateLimiter
from cardsift.inference.service import CallError, ModelService, Request
from cardsift.plans.classification import classify_model_only, classify_under_throttling
from cardsift.sources.outputs import Outputs
from tests.awkward import reply
from tests.support import CallLog, payment, write_tables

LEGIT = reply("LEGIT")


class FakeClock:
    """A simulated clock that advances only when sleep is called."""

    def __init__(self):
        self.now = 0.0

    def sleep(self, seconds):
        self.now += max(seconds, 1e-9)

    def pacer(self, **kwargs):
        return AdaptiveRateLimiter(**kwargs, clock=lambda: self.now, sleep=self.sleep)

    def call_for(self, seconds, limiter, max_per_second):
        """Simulate calls against a one-second sliding-window limit and return the (succeeded, throttled) counts."""
        end = self.now + seconds
        window = deque([-1.0] * max_per_second, max_per_second)
        succeeded = 0
        throttled = 0
        while self.now < end:
            started = limiter.wait_turn()
            self.sleep(0.002)
            if started - window[0] < 1:
                throttled += 1
                limiter.throttled(started, retry_after=window[0] + 1 - started)
            else:
                succeeded += 1
                window.append(started)
                limiter.answered()
        return succeeded, throttled


def test_rate_converges_below_unknown_limit_and_recovers_when_limit_rises():
    clock = FakeClock()
    limiter = clock.pacer()
    for max_per_second in (20, 5, 40):
        clock.call_for(600, limiter, max_per_second)
        succeeded, throttled = clock.call_for(300, limiter, max_per_second)
        assert succeeded >= 0.7 * 300 * max_per_second and throttled <= 0.02 * succeeded


class OversleepingClock(FakeClock):
    """A fake clock that slightly overshoots every sleep, as a real machine does."""

    def sleep(self, seconds):
        super().sleep(seconds + 1e-4)


def test_throughput_approaches_service_limit_with_few_throttled_calls(monkeypatch):
    clock = OversleepingClock()
    succeeded = 0
    throttled = 0
    monkeypatch.setattr(stand_ins, "time", SimpleNamespace(monotonic=lambda: clock.now))
    limiter = clock.pacer()
    client = stand_ins.RateLimitedClient(calls=500, seconds=0.1)
    request = Request(1, "Risk score: 0/100", 0, 5)
    while clock.now < 20:
        started = limiter.wait_turn()
        try:
            client(request)
        except CallError as error:
            throttled += 1
            limiter.throttled(started, error.retry_after)
        else:
            succeeded += 1
            limiter.answered()
    assert succeeded >= 0.9 * 20 * 5_000 and throttled <= 0.001 * succeeded


def test_limiter_compensates_for_oversleep_within_quota_but_not_for_idle_time():
    clock = OversleepingClock()
    limiter = clock.pacer(rate=5_000)
    clock.sleep(60)
    starts = [limiter.wait_turn() for _ in range(5_000)]
    assert starts[-1] - starts[0] == pytest.approx(1, abs=0.01)

    limiter = clock.pacer(seconds_per_request=0.001, rate=5_000)
    clock.sleep(60)
    starts = [limiter.wait_turn() for _ in range(100)]
    assert min(later - earlier for earlier, later in pairwise(starts)) >= 0.001


def test_stall_before_throttled_call_does_not_distort_rate_estimate():
    clock = FakeClock()
    limiter = clock.pacer(rate=5_000)
    for _ in range(5_000):
        limiter.wait_turn()
    clock.sleep(0.05)
    limiter.throttled(limiter.wait_turn())
    assert 2_250 <= limiter.rate <= 2_500


def test_recovered_rate_never_exceeds_quota():
    clock = FakeClock()
    limiter = clock.pacer(seconds_per_request=0.1)
    clock.call_for(60, limiter, 2)
    clock.call_for(600, limiter, 1_000)
    assert clock.call_for(100, limiter, 1_000) == (pytest.approx(1_000, abs=1), 0)


def test_concurrent_throttled_calls_halve_rate_only_once():
    clock = FakeClock()
    limiter = clock.pacer(seconds_per_request=0.1)
    for started in [limiter.wait_turn() for _ in range(8)]:
        limiter.throttled(started, retry_after=3)
    assert [limiter.wait_turn(), limiter.wait_turn()] == pytest.approx([3.8, 4.0])


def test_throttled_call_pauses_and_slows_all_threads_in_task(spark, tmp_path):
    def handle_request(request):
        if request.request_id == 40:
            raise CallError(
                "slow down", retryable=False, retry_after=1.5, throttled=True
            )
        return LEGIT

    log = CallLog(tmp_path)
    limits = {
        "max_concurrent_calls": 4,
        "calls_per_task": 4,
        "requests_per_minute": 2_400,
    }
    df = spark.range(60, numPartitions=1).toDF("transaction_id")
    run_inference(
        df,
        lit("?"),
        log.watch(ModelService(lambda: handle_request, "made-up"), **limits),
    ).collect()
    (throttled_at,) = (call["end"] for call in log.calls() if call["id"] == 40)
    later_starts = sorted(
        call["start"] for call in log.calls() if call["start"] > throttled_at + 0.3
    )
    assert len(later_starts) >= 10 and later_starts[0] >= throttled_at + 1.5
    assert (later_starts[-1] - later_starts[0]) / (len(later_starts) - 1) >= 1.7 / 40


def test_initial_rate_applies_from_first_call_and_can_increase():
    clock = FakeClock()
    limiter = clock.pacer(rate=10)
    assert clock.call_for(3, limiter, 20) == (pytest.approx(32, abs=2), 0)
    assert clock.call_for(20, limiter, 20)[1] == 0 and limiter.rate > 15


def test_throttled_calls_count_toward_max_attempts_only_after_grace_period(spark):
    def create_client(throttle_count):
        remaining_throttles = iter(range(throttle_count))

        def handle_request(request):
            if next(remaining_throttles, None) is None:
                return LEGIT
            raise CallError("slow down", retry_after=0.05, throttled=True)

        return handle_request

    df = spark.range(1).toDF("transaction_id")
    model = ModelService(partial(create_client, 3), "made-up", max_attempts=2)
    for grace_period, expected in {60: ("LEGIT", 4, 3), 0: (None, 2, 2)}.items():
        result_df = run_inference(
            df,
            lit("?"),
            replace(model, patience_seconds=grace_period, backoff_seconds=0),
        )
        assert result_df.select(
            "classification", "attempts", "throttled"
        ).collect() == [expected]


def test_next_run_starts_from_persisted_rate(spark, tmp_path):
    outputs = Outputs(spark, f"{tmp_path}/output")
    client_factory = partial(stand_ins.RateLimitedClient, calls=10, seconds=0.25)
    log = CallLog(tmp_path)
    model = log.watch(
        ModelService(client_factory, "made-up", max_attempts=1, max_concurrent_calls=1)
    )

    def run_job(num_rows):
        input_dir = write_tables(
            tmp_path / str(num_rows), card_transactions=map(payment, range(num_rows))
        )
        labels_df = classify_under_throttling(
            spark, input_dir, outputs.folder, model=model
        ).select("classification")
        assert labels_df.collect() == [("LEGIT",)] * num_rows
        return outputs.load("calls_v2")

    first, second = run_job(150), run_job(160)
    assert (
        0 < first["throttled_calls"] == second["throttled_calls"]
        and 600 <= first["granted_per_minute"] <= 3_600
    )
    rerun_starts = [call["start"] for call in log.calls() if call["id"] >= 150]
    assert (
        len(rerun_starts) == 10
        and max(rerun_starts) - min(rerun_starts)
        >= 8 * 60 / first["granted_per_minute"]
    )


@pytest.mark.parametrize(
    ("concurrent", "per_task", "cores"),
    [(7, 1, 16), (64, 8, 6), (3, 8, 4), (None, 2, 10)],
)
def test_quota_shares_sum_to_model_limits(concurrent, per_task, cores):
    limits = {"requests_per_minute": 600, "tokens_per_minute": 9_000}
    model = ModelService(
        stand_ins.TierClient,
        "a",
        max_concurrent_calls=concurrent,
        calls_per_task=per_task,
        **limits,
    )
    shares = model.shares(4, cores)
    assert sum(share.tasks(cores) for share in shares) == model.tasks(cores)
    assert (
        sum(share.requests_per_commit for share in shares) <= model.requests_per_commit
    )
    assert {
        name: sum(getattr(share, name) for share in shares) for name in limits
    } == pytest.approx(limits)


def test_slow_call_does_not_block_other_batches_and_global_concurrency_limit_holds(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")

    def block_first_request_until_eight_commits(request):
        deadline = time.time() + 90
        while request.request_id == 0 and not any(
            Path(output_dir).glob("models/*/*/_commits/00000008.json")
        ):
            if time.time() > deadline:
                raise CallError("no other portion went ahead", retryable=False)
            time.sleep(0.05)
        return LEGIT

    log, model = CallLog(tmp_path), ModelService(
        lambda: block_first_request_until_eight_commits, "made-up"
    )
    model = log.watch(
        model, seconds_per_call=0.03, max_concurrent_calls=3, requests_per_commit=12
    )
    input_dir = write_tables(
        tmp_path, card_transactions=[payment(i) for i in range(40)]
    )
    labels = [
        row.classification
        for row in classify_model_only(
            spark, input_dir, output_dir, model=model
        ).collect()
    ]
    assert labels == ["LEGIT"] * 40 and set(log.times_sent().values()) == {1}
    calls = log.calls()
    assert (
        max(
            sum(other["start"] <= call["start"] < other["end"] for other in calls)
            for call in calls
        )
        <= 3
    )
