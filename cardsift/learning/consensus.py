"""Estimate each version's error rates from agreement between versions, without ground truth (Dawid and Skene,
"Maximum likelihood estimation of observer error-rates using the EM algorithm", 1979).

Transactions with the same votes are interchangeable, so Spark aggregates them by vote pattern once and the EM
iterations run on the pattern counts.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from cardsift.functions.labels import label_to_severity
from cardsift.functions.literals import sql_text
from cardsift.operators.rows import collect_summary, create_small_df
from cardsift.sources.scratch import materialize

NO_VOTE = -1

# Up to this many versions, the patterns (at most 3^10) are collected to the driver; above it they stay distributed.
MAX_VERSIONS_IN_MEMORY = 10


class _Estimates(NamedTuple):
    prevalence: float
    sensitivity: np.ndarray
    specificity: np.ndarray


def estimate_error_rates(predictions: DataFrame, iterations: int = 20) -> DataFrame:
    """Return ``votes``, ``sensitivity``, ``specificity`` and the overall ``prevalence`` for each version with votes."""
    schema = "model_version string, votes bigint, sensitivity double, specificity double, prevalence double"
    versions = [
        name
        for (name,) in collect_summary(
            predictions.select("model_version").distinct(), "versions"
        )
    ]
    if not versions:
        return create_small_df(predictions.sparkSession, [], schema)

    patterns = _vote_patterns(predictions, versions)
    if len(versions) <= MAX_VERSIONS_IN_MEMORY:
        e_step = partial(_expected_counts, np.array(patterns.collect()))
    else:
        e_step = partial(_expected_counts_in_spark, materialize(patterns))

    estimates = None
    for _ in range(iterations):
        (
            transactions,
            positives,
            votes,
            votes_on_positives,
            true_positives,
            true_negatives,
        ) = e_step(estimates)
        estimates = _Estimates(
            prevalence=float((positives[0] + 1) / (transactions[0] + 2)),
            sensitivity=(true_positives + 1) / (votes_on_positives + 2),
            specificity=(true_negatives + 1) / (votes - votes_on_positives + 2),
        )
    version_stats = zip(
        versions,
        votes.tolist(),
        estimates.sensitivity.tolist(),
        estimates.specificity.tolist(),
        strict=True,
    )
    rows = [
        (name, round(count), *rates, estimates.prevalence)
        for name, count, *rates in version_stats
        if count
    ]
    return create_small_df(predictions.sparkSession, rows, schema)


def _vote_patterns(predictions: DataFrame, versions: list[str]) -> DataFrame:
    """Count transactions by vote pattern, with one column per version for its latest vote (1, 0 or ``NO_VOTE``)."""
    votes = predictions.withColumn(
        "vote",
        coalesce((label_to_severity("classification") > 0).cast("int"), lit(NO_VOTE)),
    )
    latest_vote_sql = "coalesce(max_by(vote, prediction_id) FILTER (WHERE model_version = {}), {}) AS vote_{}"
    vote_columns = [
        expr(latest_vote_sql.format(sql_text(name), NO_VOTE, index))
        for index, name in enumerate(versions)
    ]
    per_transaction = (
        votes.groupBy("transaction_id").agg(*vote_columns).drop("transaction_id")
    )
    return per_transaction.groupBy(per_transaction.columns).count()


def _expected_counts(patterns: np.ndarray, estimates: _Estimates | None) -> np.ndarray:
    """Run the E-step: compute six additive statistics per version from each pattern's probability of being positive."""
    patterns = patterns[(patterns[:, :-1] != NO_VOTE).any(axis=1)]
    yes = patterns[:, :-1] == 1
    no = patterns[:, :-1] == 0
    counts = patterns[:, -1].astype(float)
    if estimates is None:
        posterior = yes.sum(axis=1) / (yes | no).sum(axis=1)
    else:
        prevalence, sensitivity, specificity = estimates
        log_odds = np.log(prevalence / (1 - prevalence))
        log_odds += yes @ np.log(sensitivity / (1 - specificity)) + no @ np.log(
            (1 - sensitivity) / specificity
        )
        posterior = np.exp(-np.logaddexp(0, -log_odds))
    positives = counts * posterior
    ones = np.ones_like(yes)
    totals = [counts @ ones, positives @ ones]
    return np.array(
        [
            *totals,
            counts @ (yes | no),
            positives @ (yes | no),
            positives @ yes,
            (counts - positives) @ no,
        ]
    )


def _expected_counts_in_spark(
    patterns: DataFrame, estimates: _Estimates | None
) -> np.ndarray:
    def sum_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = _expected_counts(batch.to_numpy(), estimates).ravel()
            yield pd.DataFrame({"place": range(len(sums)), "amount": sums})

    totals = (
        patterns.mapInPandas(sum_batches, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
    )
    return np.array([total for _, total in sorted(totals.collect())]).reshape(
        -1, len(patterns.columns) - 1
    )
