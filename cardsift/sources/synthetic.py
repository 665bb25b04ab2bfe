"""Seeded synthetic transactions and profiles at any scale, for load tests and as a no-information baseline.

Every value is derived from a hash of the row's key, so the output is deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from cardsift.functions.hashing import hash_choice, hash_randint
from cardsift.sources.schemas import (
    CATEGORIES,
    COUNTRIES,
    DOMAINS,
    FEATURES,
    PROFILE_FIELDS,
)

# Each field is sampled uniformly from an integer range (amounts in cents) or a list of values.
_TRANSACTION_VALUE_DOMAINS = {
    "amount": range(1_000, 800_001),
    "velocity_24h": range(1, 16),
    "customer_age_days": range(1, 1_001),
    "device_changed": (True, False),
    "card_present": (True, False),
    **DOMAINS,
}
_PROFILE_VALUE_DOMAINS = {
    "avg_amount": range(10_000, 300_001),
    "common_country": COUNTRIES,
    "preferred_category": CATEGORIES,
    "avg_velocity": range(1, 6),
    "usual_card_present": (True, False),
}
_MONEY_FIELDS = ("amount", "avg_amount")


def _sample_column(
    seed: int, field: str, sql_type: str, key_col: str, domain: range | tuple
) -> Column:
    if isinstance(domain, range):
        sampled = hash_randint(seed, field, key_col, domain[0], domain[-1])
    else:
        sampled = hash_choice(seed, field, key_col, domain)
    return (
        (sampled / 100 if field in _MONEY_FIELDS else sampled)
        .cast(sql_type)
        .alias(field)
    )


def generate_transactions(spark: SparkSession, count: int, seed: int = 42) -> DataFrame:
    """Generate transactions with IDs 1 to ``count`` and nine independently sampled features."""
    columns = [
        _sample_column(seed, name, sql_type, "id", _TRANSACTION_VALUE_DOMAINS[name])
        for name, sql_type in FEATURES.items()
    ]
    ids_df = spark.range(1, count + 1)
    return ids_df.select(ids_df.id.alias("transaction_id"), *columns)


def generate_profiles(customers_df: DataFrame, seed: int = 42) -> DataFrame:
    """Generate a random profile for each row's ``customer_id``, independent of the customer's actual behaviour."""
    columns = [
        _sample_column(
            seed, name, sql_type, "customer_id", _PROFILE_VALUE_DOMAINS[name]
        )
        for name, sql_type in PROFILE_FIELDS.items()
    ]
    return customers_df.select("customer_id", *columns)


def assign_customers(
    transactions_df: DataFrame, num_customers: int = 50, seed: int = 42
) -> DataFrame:
    """Assign a ``customer_id`` from 1 to ``num_customers``, determined only by the seed and the transaction ID."""
    return transactions_df.withColumn(
        "customer_id",
        hash_randint(seed, "customer_id", "transaction_id", 1, num_customers),
    )
