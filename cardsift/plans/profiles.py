"""Jobs that build, maintain and backtest customer profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.clock import timestamp_literal
from cardsift.operators import merges
from cardsift.operators.profile_audit import doubtful_lookups
from cardsift.operators.profiles import current_profiles, learn_profiles
from cardsift.operators.rule_analysis import backtest_profiles, find_stale_profiles
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import PROFILE_FIELDS
from cardsift.sources.scratch import materialize
from cardsift.sources.synthetic import generate_profiles


def build_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    before: str | None = None,
) -> DataFrame:
    """Compute each customer's mean amount and velocity and their most common country, category and card presence.

    ``before`` restricts the history to transactions before that time. The profiles overwrite the CSV table
    ``customer_profiles``.
    """
    profiles = learn_profiles(read_input(spark, data_dir, "card_transactions"), before)
    return Outputs(spark, output_dir).store("customer_profiles", profiles, "csv")


def merge_profile_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_load_before: str = "2025-02-01",
) -> DataFrame:
    """Upsert rows from an append-only file into ``current_profiles``, keeping one profile per customer.

    Rows dated before ``first_load_before`` form the initial load, and the rest are merged into it. The last row in file
    order takes precedence, regardless of its date. ``merge_action`` is relative to the initial load.
    """
    updates = read_input(spark, data_dir, "customer_profiles")
    table = Outputs(spark, output_dir).keyed_table("current_profiles", "customer_id")
    if not table.exists:
        in_initial_load = col("updated_at") < timestamp_literal(first_load_before)
        table.replace(merges.init_profile_table(updates.filter(in_initial_load)))
        updates = updates.filter(~in_initial_load)
    table.upsert(merges.build_profile_upserts(table.read(), updates))
    return table.read()


def refresh_profiles_from_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 30,
    min_transactions: int = 5,
) -> DataFrame:
    """Recompute the profiles of recently active customers and upsert them into ``refreshed_profiles``.

    A customer needs ``min_transactions`` in the feed's last ``days`` days; all others keep their stored profile.
    """
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    table = Outputs(spark, output_dir).keyed_table("refreshed_profiles", "customer_id")
    recent_transactions = transactions.filter(
        col("ts") > transactions.selectExpr(f"max(ts) - INTERVAL {days} DAYS").scalar()
    )
    initial_load = merges.init_profile_table(profiles).select(
        "customer_id", *PROFILE_FIELDS, "merge_action"
    )
    stored_profiles, learned_profiles = run_concurrently(
        spark,
        lambda: table.create_once(lambda: initial_load),
        lambda: materialize(
            learn_profiles(recent_transactions).filter(
                col("history_size") >= min_transactions
            )
        ),
    )
    table.upsert(
        merges.build_relearned_profile_upserts(stored_profiles, learned_profiles)
    )
    return table.read()


def backtest_history_profiles(
    spark: SparkSession, data_dir: str, *, test_from: str = "2025-03-01"
) -> DataFrame:
    """Backtest whether profiles learned from history detect fraud better than the stored profiles.

    Both are snapshotted as of ``test_from`` and evaluated on the labelled transactions from that date onward.
    """
    transactions, profiles, truth = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles", "ground_truth"
    )
    profiles_by_source = {
        "stored": current_profiles(
            profiles.filter(col("updated_at") < timestamp_literal(test_from))
        ),
        "history": learn_profiles(transactions, before=test_from),
    }
    return backtest_profiles(
        transactions.filter(col("ts") >= timestamp_literal(test_from)),
        truth,
        profiles_by_source,
    )


def placebo_profile_backtest(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Backtest the stored profiles against randomly generated ones to measure their predictive value.

    Two of the behavioural rules need no profile and the others fire often with a wrong one, so even random profiles
    detect many positives. Only the lift over this placebo baseline is attributable to the stored profiles.
    """
    transactions, profiles, truth = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles", "ground_truth"
    )
    stored_profiles = current_profiles(profiles)
    return backtest_profiles(
        transactions,
        truth,
        {
            "stored": stored_profiles,
            "placebo": generate_profiles(stored_profiles, seed),
        },
    )


def stale_profile_report(
    spark: SparkSession, data_dir: str, *, min_transactions: int = 5
) -> DataFrame:
    """List customers whose typical transaction would trigger rules when scored against their stored profile.

    That transaction has the mean amount and velocity and the most common country and category over a history of at
    least ``min_transactions``. Its ``typical_score`` is the baseline score for most of the customer's transactions.
    """
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    learned_profiles = learn_profiles(transactions).filter(
        col("history_size") >= min_transactions
    )
    return find_stale_profiles(current_profiles(profiles), learned_profiles)


def audit_profile_lookups(
    spark: SparkSession,
    data_dir: str,
    *,
    order_by: Sequence[str] | None = ("updated_at",),
) -> DataFrame:
    """List customers that would fail strict profile scoring, or whose latest profile a late-arriving row overrides.

    Scoring uses the last appended row, which may not be the latest by ``order_by``. Each customer is reported with the
    conflicting fields and the affected transaction count and amount, so one run gives the data provider every issue
    to fix.
    """
    return doubtful_lookups(
        *read_inputs(spark, data_dir, "card_transactions", "customer_profiles"),
        order_by,
    )
