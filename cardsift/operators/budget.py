"""Allocate a fixed token budget to the transactions that benefit most from model inference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    length,
    lit,
    zeroifnull,
)

from cardsift.functions.labels import SUSPICIOUS_THRESHOLD, band
from cardsift.functions.prompts import RULES_TEMPLATE
from cardsift.inference.service import CHARACTERS_PER_TOKEN
from cardsift.operators.skew import use_all_cores

PRIORITY_COLUMNS = ("margin", "negated_stake", "transaction_id")

_NUM_BUCKETS = 4_096


def estimate_request_costs(transactions: DataFrame, output_tokens: int) -> DataFrame:
    """Deduplicate transactions and add ``risk_score``, the ``PRIORITY_COLUMNS`` and a version 2 request's ``cost``.

    Scores closest to the flagging threshold rank first, since the rules are least certain there. Ties go to the largest
    amount in whole units; refunds and invalid amounts count as 0. The cost is the estimated prompt tokens plus the
    ``output_tokens`` allowed for the reply.
    """
    repartitioned = use_all_cores(
        transactions.select("transaction_id", *RULES_TEMPLATE.fields),
        by=["transaction_id"],
    )
    scored = repartitioned.distinct().withColumn(
        "risk_score", RULES_TEMPLATE.rules.score()
    )
    return scored.withColumns(
        {
            "margin": F.abs(col("risk_score") - SUSPICIOUS_THRESHOLD),
            "negated_stake": expr(
                "if(amount > 0 AND amount < double('inf'), -floor(least(amount, 1e15D)), 0)"
            ),
            "cost": ceil(length(RULES_TEMPLATE.prompt()) / CHARACTERS_PER_TOKEN)
            + output_tokens,
        }
    )


def within_budget(
    df: DataFrame,
    order_by: Sequence[str],
    cost_column: str,
    budget: float,
    buckets: int = _NUM_BUCKETS,
) -> Column:
    """Return a predicate for rows whose cumulative cost in ``order_by`` order fits ``budget``. Ties are never split.

    The ordering and cost columns must be non-null integers, and costs non-negative. Input rows are never sorted or
    shuffled: each pass sums the costs into roughly ``buckets`` buckets, and the next pass refines only the bucket where
    the budget runs out. ``df`` is therefore scanned a few times per ordering column and should be materialized.
    """
    bound_exprs = [array(*map(agg_func, order_by)) for agg_func in (F.min, F.max)]
    candidates, bucket = df, lit(True)
    while True:
        for _, bucket_cost, lows, highs in sorted(
            candidates.groupBy(bucket).agg(F.sum(cost_column), *bound_exprs).collect()
        ):
            if bucket_cost > budget:
                break
            budget -= bucket_cost
        else:
            return lit(True)
        if lows == highs:
            return array(*order_by).cast("array<bigint>") < lit(lows).cast(
                "array<bigint>"
            )
        ranges = list(zip(order_by, lows, highs, strict=True))
        candidates = df.filter(
            " AND ".join(
                f"{name} >= {low} AND {name} <= {high}" for name, low, high in ranges
            )
        )
        bucket = next(
            expr(f"{name} DIV {(high - low) // buckets + 1}")
            for name, low, high in ranges
            if low < high
        )


def decisions(replies: DataFrame, unsent: DataFrame) -> DataFrame:
    """Return one label per transaction: the model's classification if available, otherwise the score band."""
    model_results = replies.select(
        "transaction_id", "risk_score", "classification", "total_tokens", "error"
    )
    combined = model_results.unionByName(
        unsent.select("transaction_id", "risk_score"), allowMissingColumns=True
    )
    return combined.select(
        "transaction_id",
        "risk_score",
        coalesce("classification", band("risk_score")).alias("classification"),
        expr(
            "nvl2(error, 'rules_after_failure', nvl2(classification, 'model', 'rules')) AS decided_by"
        ),
        zeroifnull("total_tokens").alias("total_tokens"),
    )
