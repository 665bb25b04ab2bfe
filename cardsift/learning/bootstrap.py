"""Bootstrap confidence intervals for accuracy, precision and recall.

The metrics depend only on the four confusion matrix counts, which follow a multinomial distribution when n rows are
sampled with replacement. Sampling the counts directly is equivalent to bootstrapping the rows, without copying them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cardsift.functions.labels import confusion_counts

# Metric -> (numerator mask, denominator mask) over the counts (tp, tn, fp, fn).
_METRICS = {
    "accuracy": ((1, 1, 0, 0), (1, 1, 1, 1)),
    "precision": ((1, 0, 0, 0), (1, 0, 1, 0)),
    "recall": ((1, 0, 0, 0), (1, 0, 0, 1)),
}


def metric_intervals(
    labeled_predictions: DataFrame, resamples: int = 200, seed: int = 42
) -> DataFrame:
    """Return the denominator ``m``, the point ``estimate`` and a 95% percentile interval per version and metric."""

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for version, *counts in batch.itertuples(index=False):
                yield pd.DataFrame(
                    _bootstrap_intervals(version, np.array(counts), resamples, seed)
                )

    schema = "model_version string, metric string, m bigint, estimate double, ci_low double, ci_high double"
    return (
        labeled_predictions.groupBy("model_version")
        .agg(*confusion_counts())
        .mapInPandas(resample, schema)
    )


def _bootstrap_intervals(
    version: str, counts: np.ndarray, resamples: int, seed: int
) -> Iterator[tuple]:
    draws = np.random.default_rng([seed, *version.encode()]).multinomial(
        counts.sum(), counts / counts.sum(), resamples
    )
    for metric, (numerator_mask, denominator_mask) in _METRICS.items():
        if denominator := counts @ denominator_mask:
            valid_draws = draws[draws @ denominator_mask > 0]
            ci_low, ci_high = np.percentile(
                valid_draws @ numerator_mask / (valid_draws @ denominator_mask),
                [2.5, 97.5],
            )
            yield version, metric, denominator, counts @ numerator_mask / denominator, ci_low, ci_high
