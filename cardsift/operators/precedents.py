"""Similarity search for precedents: the labelled historical transactions nearest to an alert."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, upper

from cardsift.functions.labels import LABELS
from cardsift.operators.neighbours import SearchConfig, nearest
from cardsift.sources.schemas import FEATURES

NUMERIC_FEATURES = ("amount", "velocity_24h", "customer_age_days")


def with_precedent_labels(
    transactions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Join distinct transactions to their upper-cased true label as ``precedent_label``, keeping only valid labels."""
    labels = ground_truth.select(
        "transaction_id", upper("true_label").alias("precedent_label")
    )
    deduplicated = transactions.select("transaction_id", *FEATURES).distinct()
    return deduplicated.join(
        labels.filter(col("precedent_label").isin(*LABELS)), "transaction_id"
    )


def find_nearest_precedents(
    alerts: DataFrame,
    precedents: DataFrame,
    count: int,
    sizes: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the ``count`` nearest precedents for each distinct alert, or all of them if there are fewer.

    ``precedents`` is the output of ``with_precedent_labels``. The ``distance`` sums ``|ln(1 + a) - ln(1 + b)|`` over
    the numeric features, treating null, negative and non-finite values as 0, and adds 1 for each categorical feature
    that differs under null-safe equality.
    """
    queries = alerts.select("transaction_id", _feature_vector()).distinct()
    points = precedents.select(
        col("transaction_id").alias("precedent_id"),
        "precedent_label",
        _feature_vector(),
    )
    limits = [math.inf if name in NUMERIC_FEATURES else 1 for name in FEATURES]
    neighbours = nearest(queries, points, limits, count, sizes)
    return neighbours.select(
        "transaction_id", "rank", "precedent_id", "precedent_label", "distance"
    )


def _feature_vector() -> Column:
    """Build the ``point`` column from the features.

    Categories are hashed to integers that a double represents exactly, so different values are at least 1 apart.
    """
    numeric_sql = "if({0} > 0 AND {0} < double('inf'), log1p({0}), 0D)"
    categorical_sql = "double(shiftright(xxhash64({0}, {0} IS NULL), 11))"
    coordinates = (
        (numeric_sql if name in NUMERIC_FEATURES else categorical_sql).format(name)
        for name in FEATURES
    )
    return expr(f"array({', '.join(coordinates)}) AS point")
