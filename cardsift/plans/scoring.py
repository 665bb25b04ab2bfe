"""Rule-based transaction scoring jobs that make no model calls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, to_date

from cardsift.functions.clock import timestamp_literal, month_start
from cardsift.functions.rules import OPERATIONAL_RULES
from cardsift.operators.profiles import (
    attach_profiles,
    attach_profiles_as_of,
    attach_trailing_profiles,
)
from cardsift.operators.rows import collect_summary
from cardsift.operators.rule_sets import load_rule_sets, score_by_rule_set
from cardsift.operators.scoring import with_behavioral_score, with_risk_score
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import BEHAVIORAL_FEATURES
from cardsift.sources.tables import Table

_PROFILE_SCORING_COLUMNS = ("transaction_id", "customer_id", "ts", *BEHAVIORAL_FEATURES)
_ROWS_PER_WRITER = 20_000_000


def score_operational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the operational rules to every transaction row and return its rule flags, score, band and reasons."""
    scored = with_risk_score(read_input(spark, data_dir, "card_transactions"))
    return scored.select(
        "transaction_id",
        *OPERATIONAL_RULES.flags(),
        "risk_score",
        "rule_label",
        "risk_factors",
    )


def score_behavioral(
    spark: SparkSession, data_dir: str, *, on_missing: str = "keep"
) -> DataFrame:
    """Score every transaction row against its customer's current profile.

    Rows without a profile are kept by default; only the device and merchant rules can fire for them. Set
    ``on_missing`` to "drop" to filter them out, or to "error" to fail the job.
    """
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    return with_behavioral_score(
        attach_profiles(transactions, profiles, on_missing)
    ).select(
        "transaction_id",
        "customer_id",
        "has_profile",
        "behavioral_score",
        "rule_label",
        "risk_factors",
    )


def score_rule_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each distinct transaction with every rule set in ``risk_rules``, so new rules need no code changes.

    Rules that can never fire are reported in ``faulty_rules.json``.
    """
    transactions, risk_rules = read_inputs(
        spark, data_dir, "card_transactions", "risk_rules"
    )
    rule_sets, invalid_rules = load_rule_sets(risk_rules)
    Outputs(spark, output_dir).report("faulty_rules", invalid_rules)
    return score_by_rule_set(transactions, rule_sets)


def score_with_profiles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore each distinct transaction against its point-in-time customer profile to avoid data leakage."""
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    enriched = attach_profiles_as_of(
        transactions.select(*_PROFILE_SCORING_COLUMNS), profiles
    )
    return with_behavioral_score(enriched).select(
        "transaction_id", "profile_id", "behavioral_score", "rule_label"
    )


def score_against_trailing_history(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Score each distinct transaction against its customer's previous ``days`` days, simulating a nightly refresh."""
    transactions = read_input(spark, data_dir, "card_transactions").select(
        *_PROFILE_SCORING_COLUMNS
    )
    return with_behavioral_score(attach_trailing_profiles(transactions, days)).select(
        "transaction_id",
        "history_size",
        "avg_amount",
        "avg_velocity",
        "common_country",
        "preferred_category",
        "behavioral_score",
    )


def score_new_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally score new transactions into ``scored_transactions`` and return a summary by payment date.

    Each calendar month of ``received_at`` is one load. Loads are append-only and the table is partitioned by payment
    date, so late-arriving rows go to the correct partition. Each load is committed with a checksum of its transaction
    IDs: unchanged loads are skipped, and changed loads append only their new transactions.
    """
    transactions = read_input(spark, data_dir, "card_transactions")
    table = Outputs(spark, output_dir).table(
        "scored_transactions", partition_by=["payment_date"]
    )
    checksum_expr = expr(
        "count(1) || '/' || sum(CAST(xxhash64(transaction_id) AS DECIMAL(28, 0)))"
    )
    loads = transactions.groupBy(month_start("received_at")).agg(
        count("*"), checksum_expr
    )
    for month, row_count, checksum in sorted(collect_summary(loads, "monthly loads")):
        committed_loads = table.notes.get("loads", {})
        if committed_loads.get(str(month)) != checksum:
            # Range partitioning writes few files per day but still splits a day that is too large for one task.
            num_partitions = max(
                row_count // _ROWS_PER_WRITER, spark.sparkContext.defaultParallelism
            )
            scored = _score_monthly_load(transactions, month, table)
            repartitioned = scored.repartitionByRange(
                num_partitions, "payment_date", "transaction_id"
            )
            table.append(repartitioned, loads={**committed_loads, str(month): checksum})

    stored = table.create_once(lambda: _score_and_deduplicate(transactions))
    return stored.groupBy("payment_date").agg(
        expr("count(1) AS n"),
        expr("count_if(rule_label = 'FRAUD') AS fraud"),
        expr("count_if(rule_label = 'SUSPICIOUS') AS suspicious"),
        expr("int(count(DISTINCT load)) AS loads"),
    )


def _score_monthly_load(
    transactions: DataFrame, month: date, table: Table
) -> DataFrame:
    start = timestamp_literal(month)
    received_at = col("received_at")
    in_month = (received_at >= start) & (received_at < start + expr("INTERVAL 1 MONTH"))
    scored = _score_and_deduplicate(transactions.filter(in_month))
    if str(month) in table.notes.get("loads", {}):
        scored = scored.join(
            table.read().filter(col("load") == month), "transaction_id", "left_anti"
        )
    return scored


def _score_and_deduplicate(transactions: DataFrame) -> DataFrame:
    date_cols = [
        month_start("received_at").alias("load"),
        to_date("ts").alias("payment_date"),
    ]
    return (
        with_risk_score(transactions)
        .select("transaction_id", "risk_score", "rule_label", *date_cols)
        .distinct()
    )
