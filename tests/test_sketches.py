"""Tests that approximate aggregation jobs stay within their error bounds."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cardsift.operators.monitoring import estimate_customers_between
from cardsift.plans import monitoring
from cardsift.plans import shared_sql as sql
from cardsift.sources.outputs import Outputs
from tests.support import connect_duckdb, payment, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write too many customers and devices for exact sketch counts, with some keys near the heavy-hitter threshold."""
    rng = np.random.default_rng(11)
    num_rows = 120_000
    hot_keys = np.repeat([1, 2, 3, 4, 5], [num_rows // 3, 601, 600, 479, 300])
    customer_ids = rng.permutation(
        np.concatenate([hot_keys, rng.integers(100, 10**6, num_rows - len(hot_keys))])
    ).tolist()
    rows = [
        payment(
            i,
            auth_id=i,
            customer_id=customer_id,
            device_id=f"device {customer_id}",
            amount=amount,
            velocity_24h=9,
            ts=datetime(2025, 1, 1 + i % 9),
        )
        for i, (customer_id, amount) in enumerate(
            zip(customer_ids, rng.lognormal(6, 1.5, num_rows).tolist(), strict=True)
        )
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), card_transactions=rows, auth_events=rows
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_amount_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = f"""SELECT merchant_country, merchant_category, list(amount) FROM {sql.TRANSACTIONS}
                  WHERE isfinite({sql.AMOUNT}) GROUP BY ALL"""
    groups = {
        tuple(key): np.array(values)
        for *key, values in connect_duckdb(data_dir).sql(query).fetchall()
    }
    result = monitoring.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(tuple(row[:2]) for row in result) == Counter(list(groups))
    for country, category, n, high_amount_ratio, *quantiles in result:
        amounts = groups[country, category]
        assert (n, high_amount_ratio) == (
            len(amounts),
            pytest.approx((amounts > 3000).mean()),
        )
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in amounts
            assert (amounts <= value).sum() >= (q - 0.001) * n - 1 and (
                amounts < value
            ).sum() <= (q + 0.001) * n + 1


def test_flagged_customer_counts_are_within_five_percent_for_any_date_range(
    spark, data_dir, tmp_path
):
    query = f"""SELECT ts::DATE, list(customer_id) FROM {sql.SCORED_TRANSACTIONS}
                WHERE risk_score >= 30 AND customer_id IS NOT NULL GROUP BY ALL"""
    customers_by_day = dict(connect_duckdb(data_dir).sql(query).fetchall())

    def get_expected_count(start: date, end: date):
        exact_count = len(
            set().union(
                *(
                    customers
                    for day, customers in customers_by_day.items()
                    if start <= day <= end
                )
            )
        )
        return pytest.approx(exact_count, rel=0.05, abs=2)

    result = monitoring.approx_flagged_customers(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert sorted(row.payment_date for row in result) == sorted(customers_by_day)
    for day, daily_count, weekly_count in result:
        assert (daily_count, weekly_count) == (
            get_expected_count(day, day),
            get_expected_count(day - timedelta(days=6), day),
        )

    sketches_df = (
        Outputs(spark, str(tmp_path)).table("flagged_customer_sketches").read()
    )
    date_range = (date(2025, 1, 2), date(2025, 2, 10))
    assert estimate_customers_between(
        sketches_df, *date_range
    ).first().customers == get_expected_count(*date_range)


def test_all_heavy_hitters_are_reported_within_count_error_bound(spark, data_dir):
    result = monitoring.approx_busiest_keys(spark, data_dir).collect()
    for kind in ("customer", "merchant", "device"):
        query = f"SELECT {kind}_id::VARCHAR AS name, count(*) FROM auth_events WHERE name <> '' GROUP BY ALL"
        exact_counts = dict(connect_duckdb(data_dir).sql(query).fetchall())
        total = sum(exact_counts.values())
        estimated_counts = {
            row.key_value: row.estimated_rows for row in result if row.key_kind == kind
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * total
        } <= set(estimated_counts)
        for key, estimate in estimated_counts.items():
            assert (
                exact_counts[key] >= 0.004 * total
                and abs(estimate - exact_counts[key]) <= 0.001 * total
            )
