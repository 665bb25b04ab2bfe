"""Isotonic calibration: map scores to monotonically non-decreasing probabilities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def calibrate(histogram: DataFrame) -> DataFrame:
    """Return ``n``, ``positives`` and the calibrated ``probability`` for each row of a ``score_histogram``.

    Each version is fitted independently, on one row per score.
    """
    counts = histogram.selectExpr(
        "model_version", "score", "positives + negatives AS n", "positives"
    )
    schema = "model_version string, score int, n bigint, positives bigint, probability double"
    return counts.groupBy("model_version").applyInPandas(
        _pool_adjacent_violators, schema
    )


def _pool_adjacent_violators(counts: pd.DataFrame) -> pd.DataFrame:
    counts = counts.sort_values("score")
    pools = []
    for positives, n in zip(
        counts["positives"].tolist(), counts["n"].tolist(), strict=True
    ):
        num_scores = 1
        while pools and pools[-1][0] * n > positives * pools[-1][1]:
            prev_positives, prev_n, prev_num_scores = pools.pop()
            positives = positives + prev_positives
            n = n + prev_n
            num_scores = num_scores + prev_num_scores
        pools.append((positives, n, num_scores))
    positives, n, num_scores = np.array(pools).T
    return counts.assign(probability=np.repeat(positives / n, num_scores))
