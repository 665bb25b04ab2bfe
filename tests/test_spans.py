"""Tests comparing counts, sums and distinct counts over multiple rolling windows with brute-force results."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardsift.operators.features import with_velocity
from cardsift.operators.spans import presence_deltas
from cardsift.operators.timeline import compute_time_slices, with_slice_index
from cardsift.plans.features import (
    build_activity_features,
    derive_velocity,
    flag_velocity_spikes,
)
from cardsift.sources.outputs import Outputs
from tests.support import assert_same_rows, get_physical_plan, write_tables

HOURS = (1, 24, 168)
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def events():
    """Generate events with hot customer and device keys, within a microsecond of the hour to hit window boundaries."""
    rng = random.Random(3)
    return [
        {
            "auth_id": auth_id,
            "customer_id": rng.choice([1, 1, None, *rng.sample(range(2, 40), 3)]),
            "device_id": rng.choice(
                [
                    "terminal",
                    "terminal",
                    "Terminal",
                    "",
                    None,
                    f"phone {rng.randrange(9)}",
                ]
            ),
            "amount": rng.choice(
                [None, math.nan, math.inf, -12.5, 0.07, rng.randrange(10**6) / 100]
            ),
            "ts": datetime(2025, 3, 1)
            + timedelta(hours=rng.randrange(400))
            + rng.choice([0, 0, 1, -1]) * ONE_MICROSECOND,
        }
        for auth_id in range(700)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, events):
    return write_tables(
        tmp_path_factory.mktemp("spans"), auth_events=events + events[:50]
    )


@pytest.fixture(params=["whole", "sliced"])
def either_timeline(request):
    if request.param == "sliced":
        request.getfixturevalue("as_if_huge")


def get_events_in_span(events, event, hours, key):
    start = event["ts"] - timedelta(hours=hours)
    end = event["ts"]
    return [
        other
        for other in events
        if event[key] and other[key] == event[key] and start <= other["ts"] <= end
    ]


@pytest.mark.usefixtures("either_timeline")
def test_velocity_over_multiple_windows_matches_brute_force(spark, events, folder):
    result_df = derive_velocity(spark, folder, hours=[168, 1, 24, 24]).drop(
        "customer_id", "ts"
    )
    assert result_df.columns == [
        "auth_id",
        "velocity_1h",
        "velocity_24h",
        "velocity_168h",
    ]
    counts = [
        [
            len(get_events_in_span(events, event, hours, "customer_id")) or None
            for hours in HOURS
        ]
        for event in events
    ]
    assert_same_rows(
        result_df.collect(), [(auth_id, *row) for auth_id, row in enumerate(counts)]
    )


def test_all_windows_share_one_scan_shuffle_and_sort(spark, folder):
    plan = get_physical_plan(derive_velocity(spark, folder, hours=HOURS))
    assert [
        plan.count(operator)
        for operator in ("FileScan", "Exchange", "Sort [", "Window [")
    ] == [1, 1, 1, 1]


@pytest.mark.parametrize("hours", [0, [], [1, -1], [0.5]])
def test_window_hours_must_be_positive_integers(spark, hours):
    with pytest.raises(ValueError, match="hours"):
        with_velocity(spark.range(0), hours)


@pytest.mark.usefixtures("either_timeline")
def test_activity_features_support_windows_that_are_not_multiples_of_each_other(
    spark, events, folder, tmp_path
):
    expected = []
    for event, hours in ((event, hours) for event in events for hours in (5, 7, 100)):
        customer_events, device_events = (
            get_events_in_span(events, event, hours, key)
            for key in ("customer_id", "device_id")
        )
        total_cents = sum(
            round(100 * other["amount"])
            for other in customer_events
            if math.isfinite(other["amount"] or math.nan)
        )
        customer_features = (
            (
                len(customer_events),
                total_cents,
                len({other["device_id"] for other in customer_events} - {None, ""}),
            )
            if customer_events
            else [None] * 3
        )
        customer_count = (
            len({other["customer_id"] for other in device_events} - {None})
            if device_events
            else None
        )
        expected.append((event["auth_id"], hours, *customer_features, customer_count))
    Outputs(spark, str(tmp_path)).store("activity_features", spark.range(1))
    build_activity_features(spark, folder, str(tmp_path), hours=(5, 7, 100))
    assert_same_rows(
        Outputs(spark, str(tmp_path)).table("activity_features").read().collect(),
        expected,
    )


def test_velocity_spikes_are_relative_to_customer_baseline(spark, tmp_path):
    minutes_by_customer = {
        1: range(0, 20_160, 10),
        2: [0, 12_000, *range(20_000, 20_005)],
        None: range(20_000, 20_009),
    }
    auth_events = [
        {
            "auth_id": 3 * minute + (key or 0),
            "customer_id": key,
            "ts": datetime(2025, 3, 1) + timedelta(minutes=minute),
        }
        for key, minutes in minutes_by_customer.items()
        for minute in minutes
    ]
    spikes_df = flag_velocity_spikes(
        spark, write_tables(tmp_path, auth_events=auth_events * 2)
    ).filter("ts >= '2025-03-08'")
    assert_same_rows(
        spikes_df.drop("auth_id", "ts").collect(),
        [(2, 4, 5, 2 / 167), (2, 5, 6, 2 / 167)],
    )


def test_hot_keys_collapse_to_presence_deltas_and_split_into_small_time_slices(spark):
    ts_expr = "TIMESTAMP_NTZ '2025-01-01 00:00:00' + id * INTERVAL 1 SECOND AS ts"
    device_expr = "if(id % 3 = 0, 'terminal', string(id)) AS device_id"
    events_df = spark.range(60_000).selectExpr("1 AS customer_id", device_expr, ts_expr)
    assert (
        presence_deltas(
            events_df.filter("device_id = 'terminal'"),
            ["customer_id", "device_id"],
            HOURS,
        ).count()
        == 4
    )
    sliced_df = with_slice_index(
        events_df, "ts", compute_time_slices(events_df, "ts", "device_id")
    )
    assert (
        sliced_df.groupBy("device_id", "slice").count().agg(F.max("count")).first()[0]
        <= 200
    )
