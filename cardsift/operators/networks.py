"""Graph analysis of customers linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardsift.functions.labels import LABELS
from cardsift.operators.components import connected_components
from cardsift.operators.evaluation import labelled
from cardsift.operators.rows import top_n_per_group
from cardsift.operators.skew import (
    salted_left_join,
    compute_salt_bucket_counts,
    lookup_join,
)
from cardsift.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5


def find_shared_devices(events: DataFrame, max_customers: int) -> DataFrame:
    """Return the sorted ``customers`` array of each device used by 2 to ``max_customers`` customers.

    Devices with more customers are treated as public and excluded. Keeping ``max_customers + 1`` rows per device is
    enough to detect them, and avoids collecting all of their customers in one task.
    """
    pairs = (
        events.filter("customer_id IS NOT NULL AND device_id != ''")
        .select("device_id", "customer_id")
        .distinct()
    )
    capped_pairs = top_n_per_group(
        pairs, ["device_id"], ["customer_id"], max_customers + 1, "position"
    )
    devices = capped_pairs.groupBy("device_id").agg(
        expr("sort_array(collect_list(customer_id)) AS customers")
    )
    return devices.filter(f"size(customers) BETWEEN 2 AND {max_customers}").select(
        "customers"
    )


def compute_confirmed_risk(
    transactions: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute ``own_risk``, the FRAUD share of labelled transactions, for each customer with confirmed fraud."""
    is_fraud = f"int(actual_severity <=> {LABELS.index('FRAUD')})"
    fraud_rates = (
        labelled(transactions, ground_truth)
        .groupBy("customer_id")
        .agg(expr(f"avg({is_fraud}) AS own_risk"))
    )
    return fraud_rates.filter("own_risk > 0")


def find_fraud_rings(devices: DataFrame, risk: DataFrame) -> DataFrame:
    """Return each linked customer with their ring's id (minimum customer id), size and count of fraud customers."""
    # A star centred on each device's first customer yields the same components as a clique, with fewer edges.
    edges = devices.selectExpr(
        "customers[0] AS a", "explode(slice(customers, 2, size(customers))) AS b"
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    ring_stats = (
        members.join(risk, "customer_id", "left")
        .groupBy("leader")
        .agg(
            expr("min(customer_id) AS ring_id"),
            expr("count(1) AS ring_size"),
            expr("count_if(own_risk > 0) AS fraud_customers"),
        )
    )
    return lookup_join(
        members, materialize(ring_stats), ["leader"], "customer_id"
    ).drop("leader")


def propagate_risk(
    devices: DataFrame, risk: DataFrame, num_iterations: int
) -> DataFrame:
    """Compute ``network_risk`` for each linked customer by iterative propagation.

    Each iteration averages a customer's own risk with the mean ``network_risk`` of their neighbours. Public devices are
    already excluded, so each device adds few edges. Edges of high-degree customers are salted to avoid skew.
    """
    endpoints = devices.selectExpr("customers", "explode(customers) AS customer_id")
    edges = endpoints.selectExpr(
        "customer_id", "explode(array_remove(customers, customer_id)) AS neighbour"
    ).distinct()
    edges = materialize(
        lookup_join(
            edges, risk, ["customer_id"], "neighbour", traffic=endpoints
        ).fillna({"own_risk": 0})
    )

    customers = edges.groupBy("customer_id", "own_risk").agg(
        expr("count(1) AS neighbours")
    )
    scores = customers.withColumn("network_risk", col("own_risk"))
    bucket_counts = compute_salt_bucket_counts(edges, ["neighbour"])
    for iteration in range(1, num_iterations + 1):
        neighbour_scores = scores.selectExpr("customer_id AS neighbour", "network_risk")
        scores = (
            salted_left_join(
                edges, neighbour_scores, ["neighbour"], "customer_id", bucket_counts
            )
            .groupBy("customer_id", "own_risk")
            .agg(
                expr("count(1) AS neighbours"),
                expr("(own_risk + avg(network_risk)) / 2 AS network_risk"),
            )
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = materialize(scores)
    return scores.select("customer_id", "neighbours", "own_risk", "network_risk")
