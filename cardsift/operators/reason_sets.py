"""Frequent itemset mining over alert reasons, by extending sorted prefixes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    expr,
    lit,
    size,
    sort_array,
    split,
)

from cardsift.functions.rules import REASON_SEPARATOR
from cardsift.sources.scratch import materialize

# Once no tail is longer than this, all remaining subsets are counted in one pass instead of level by level.
MAX_SHORT_TAIL_LENGTH = 10


def find_frequent_reason_sets(alerts: DataFrame, min_percent: float) -> DataFrame:
    """Return, per version, each reason set found in at least ``min_percent`` of alerts, with its false alarm count.

    Alerts with identical reasons are pre-aggregated. Each row then holds a ``chosen`` prefix and a ``tail`` of later
    reasons that can extend it. While tails are long, sets are extended one reason at a time and infrequent ones are
    pruned, since no superset of an infrequent set can be frequent (the Apriori property).
    """
    reasons = sort_array(
        array_except(split("risk_factors", rf"\Q{REASON_SEPARATOR}\E"), lit([""]))
    )
    alert_counts = alerts.groupBy("model_version", "risk_factors").agg(
        expr("count(1) AS alerts"), expr("count_if(NOT actual) AS false_alarms")
    )
    initial_cols = {"chosen": expr("CAST(array() AS ARRAY<STRING>)"), "tail": reasons}
    prefixes = materialize(alert_counts.withColumns(initial_cols).drop("risk_factors"))
    totals = prefixes.groupBy("model_version").agg(expr("sum(alerts) AS total"))

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        support = candidates.groupBy("model_version", "chosen").agg(
            expr("sum(alerts) AS alerts"), expr("sum(false_alarms) AS false_alarms")
        )
        return support.join(totals, "model_version").filter(
            f"alerts * 100 >= {min_percent} * total"
        )

    frequent_sets = []
    while not prefixes.filter(f"size(tail) > {MAX_SHORT_TAIL_LENGTH}").isEmpty():
        extended = _extend_by_one_reason(prefixes)
        frequent_sets.append(materialize(filter_frequent(extended)))
        prefixes = materialize(
            extended.join(frequent_sets[-1], ["model_version", "chosen"], "left_semi")
        )
    frequent_sets.append(filter_frequent(_extend_by_all_subsets(prefixes)))
    return reduce(DataFrame.unionByName, frequent_sets).select(
        "model_version",
        array_join("chosen", REASON_SEPARATOR).alias("reasons"),
        size("chosen").alias("set_size"),
        "alerts",
        "false_alarms",
    )


def _extend_by_one_reason(prefixes: DataFrame) -> DataFrame:
    updates = {
        "chosen": expr("array_append(chosen, reason)"),
        "tail": expr("slice(tail, place + 2, size(tail))"),
    }
    return (
        prefixes.selectExpr("*", "posexplode(tail) AS (place, reason)")
        .withColumns(updates)
        .drop("place", "reason")
    )


def _extend_by_all_subsets(prefixes: DataFrame) -> DataFrame:
    masks = prefixes.filter("size(tail) > 0").selectExpr(
        "*", "explode(sequence(1, (1 << size(tail)) - 1)) AS mask"
    )
    return masks.withColumn(
        "chosen",
        expr("chosen || filter(tail, (reason, place) -> bit_get(mask, place) = 1)"),
    )
