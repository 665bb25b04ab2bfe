"""Fit rule weights to labels.

``count_firing_patterns`` aggregates the labelled transactions in Spark to at most two counts per combination of rules.
Both fitting methods need only those counts, so the data is scanned once regardless of the number of iterations.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from cardsift.functions.labels import MAX_SCORE, SUSPICIOUS_THRESHOLD
from cardsift.functions.rules import RuleSet
from cardsift.learning.newton import log_loss, minimise
from cardsift.operators.rows import collect_summary, create_small_df

MAX_PATTERNS = 1 << 18


def _as_arrays(
    patterns_df: DataFrame, rules: RuleSet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the rule flags, label and count of each firing pattern as NumPy arrays."""
    selected_df = patterns_df.select(
        *(rule.name for rule in rules.rules), "actual", "n"
    )
    rows = collect_summary(selected_df, "firing patterns", MAX_PATTERNS)
    matrix = np.array(rows, dtype=np.int64).reshape(-1, len(selected_df.columns))
    return matrix[:, :-2], matrix[:, -2].astype(bool), matrix[:, -1]


def tune_weights(patterns_df: DataFrame, rules: RuleSet, step: int = 5) -> DataFrame:
    """Tune weights by greedy coordinate descent, moving one by ``step`` until no move reduces misclassifications.

    Ties are broken in favour of the earlier rule, then in favour of decreasing the weight.
    """
    flags, labels, counts = _as_arrays(patterns_df, rules)

    def count_errors(weights: np.ndarray) -> int:
        return int(counts[(flags @ weights >= SUSPICIOUS_THRESHOLD) != labels].sum())

    initial_weights = weights = np.array([rule.weight for rule in rules.rules])
    deltas = [
        sign * step * unit
        for unit in np.eye(len(initial_weights), dtype=int)
        for sign in (-1, 1)
    ]
    n_moves = 0
    while True:
        candidates = [
            weights + delta
            for delta in deltas
            if 0 <= (weights + delta)[delta != 0][0] <= MAX_SCORE
        ]
        best_weights = min([weights, *candidates], key=count_errors)
        if best_weights is weights:
            break
        weights, n_moves = best_weights, n_moves + 1

    stats = (n_moves, count_errors(initial_weights), count_errors(weights))
    return create_small_df(
        patterns_df.sparkSession,
        [
            (rule.name, int(weight), *stats)
            for rule, weight in zip(rules.rules, weights, strict=True)
        ],
        "rule_name string, weight int, moves int, errors_before bigint, errors_after bigint",
    )


def fit_logistic_weights(
    patterns_df: DataFrame, rules: RuleSet, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression of the label on the rule flags. The result is empty unless both classes are present.

    Minimises the mean log loss plus an L2 penalty of strength ``penalty``. The intercept is not regularised.
    """
    flags, labels, counts = _as_arrays(patterns_df, rules)
    rows = []
    if labels.any() and not labels.all():
        design_matrix = np.column_stack([flags, np.ones(len(flags), dtype=np.int64)])
        penalties = np.append(np.full(flags.shape[1], penalty), 0)
        mean_loss = partial(log_loss, design_matrix, labels, counts / counts.sum())
        coefficients = minimise(
            mean_loss, penalties, np.zeros(len(penalties)), last_step=1e-10
        )
        terms = [*(rule.name for rule in rules.rules), "intercept"]
        rows = list(
            zip(
                terms,
                coefficients.tolist(),
                (counts @ design_matrix).tolist(),
                strict=True,
            )
        )
    return create_small_df(
        patterns_df.sparkSession, rows, "term string, coefficient double, fired bigint"
    )
