"""Behavioural customer segmentation with k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr

from cardsift.functions.literals import sql_double
from cardsift.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 100

# Feature name -> per-transaction SQL expression that is averaged per customer.
_CUSTOMER_FEATURES = {
    "log_amount": "if(amount > 0 AND amount < double('inf'), ln(amount), NULL)",
    "fast_share": "int((velocity_24h > 8) <=> true)",
    "new_device_share": "int(device_changed <=> true)",
    "abroad_share": "int((merchant_country != ip_country) <=> true)",
    "remote_share": "int(card_present <=> false)",
}
_FEATURE_COLUMNS = ("log_n", *_CUSTOMER_FEATURES)

# A standard deviation this small is floating-point noise on a constant feature.
_ZERO_SPREAD_TOLERANCE = 1e-12


def build_customer_features(
    transactions_df: DataFrame, min_transactions: int
) -> DataFrame:
    """Compute ``n`` and six features for each customer with at least ``min_transactions`` distinct transactions."""
    feature_exprs = (f"{sql} AS {name}" for name, sql in _CUSTOMER_FEATURES.items())
    deduplicated_df = transactions_df.selectExpr(
        "transaction_id", "customer_id", *feature_exprs
    ).distinct()
    mean_exprs = (
        expr(f"coalesce(avg({name}), 0) AS {name}") for name in _CUSTOMER_FEATURES
    )
    features_df = deduplicated_df.groupBy("customer_id").agg(
        expr("count(1) AS n"), expr("ln(count(1)) AS log_n"), *mean_exprs
    )
    return features_df.filter(f"customer_id IS NOT NULL AND n >= {min_transactions}")


def cluster_customers(
    features_df: DataFrame, n_segments: int, seed: int = 42
) -> DataFrame:
    """Run k-means on standardised features and return each customer's ``segment`` and ``distance`` to its centroid."""
    features_df = materialize(features_df)
    n_customers, *moments = features_df.selectExpr(
        "count(1)", *(f"(avg({x}), stddev_pop({x}))" for x in _FEATURE_COLUMNS)
    ).first()
    if n_customers < 2 or all(
        stddev <= _ZERO_SPREAD_TOLERANCE for _, stddev in moments
    ):
        return features_df.selectExpr(
            "customer_id", "n", "0 AS segment", "0D AS distance"
        )

    standardised_exprs = [
        (
            f"({column} - {sql_double(mean)}) / {sql_double(stddev)}"
            if stddev > _ZERO_SPREAD_TOLERANCE
            else "0D"
        )
        for column, (mean, stddev) in zip(_FEATURE_COLUMNS, moments, strict=True)
    ]
    points_df = features_df.selectExpr(
        "customer_id", "n", f"array({', '.join(standardised_exprs)}) AS point"
    )
    vectors_df = points_df.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(
        predictionCol="segment",
        k=n_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        solver="row",
    )
    model = kmeans.fit(vectors_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The segments have not settled after %d passes", MAX_ITERATIONS)
    clustered_df = model.transform(vectors_df)

    dims = range(len(_FEATURE_COLUMNS))
    centroids_df = clustered_df.groupBy("segment").agg(
        array(*(expr(f"avg(point[{i}])") for i in dims)).alias("centre")
    )
    squared_distance = " + ".join(f"pow(point[{i}] - centre[{i}], 2)" for i in dims)
    # The centroid table has one row per segment, so it is safe to broadcast.
    joined_df = clustered_df.join(broadcast(centroids_df), "segment")
    return joined_df.selectExpr(
        "customer_id", "n", "segment", f"sqrt({squared_distance}) AS distance"
    )
