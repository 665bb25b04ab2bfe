"""Logistic regression classifier on the nine features, with no language model required.

Numeric features are encoded as piecewise-linear splines and the rest as categorical values. This captures nonlinear
effects (both tiny card-testing charges and very large ones are risky) while keeping the model additive, with one term
per signal. A trained model stores those terms as SQL expressions, so scoring runs in Spark's generated code in batch or
streaming, explanations are exact, and the output is finite even for nulls, NaNs and unseen values.

More than two classes are treated as ordinal, with shared terms and one intercept per boundary (proportional odds).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from cardsift.functions.literals import sql_double, sql_text
from cardsift.functions.rules import REASON_SEPARATOR
from cardsift.learning.newton import Derivatives, log_loss, minimise
from cardsift.learning.signals import SIGNALS, CategoricalSignal, Signal, fitted_choices
from cardsift.operators.rows import sample_by_hash
from cardsift.session import run_concurrently
from cardsift.sources.scratch import cached

# Candidate ridge penalties. They apply to the summed loss, so their effect shrinks as the training set grows.
PENALTIES = (10.0, 3.0, 1.0, 0.3, 0.1, 0.03)
INTERCEPT_PENALTY = 0.0005
VALIDATION_SHARE = 0.25
# Newton's method converges quadratically, so the error left after a step this small is far smaller still.
STEP_TOLERANCE = 0.01


@dataclass(frozen=True)
class Model:
    """A trained classifier, including feature preprocessing.

    Attributes:
        terms: SQL expression for each signal's log-odds term, keyed by the signal's reason.
        usual: Baseline for each term (its mean over the training sample), keyed by the signal's reason.
        intercepts: Log odds of exceeding class 0, class 1 and so on, before adding any terms.
        penalty: The selected ridge penalty.
    """

    terms: dict[str, str]
    usual: dict[str, float]
    intercepts: list[float]
    penalty: float


def train(training_df: DataFrame, classes: int, sample_rows: int = 20_000) -> Model:
    """Train a model on transactions with a ``label`` from 0 to ``classes - 1``.

    A sample of at most ``sample_rows`` rows determines the spline knots and the penalty, which is selected by validating
    on the most recent quarter of the sample. Categorical values are counted over the full training set, so rare ones
    are not missed. The coefficients are then fitted on the full set with Newton's method, using one distributed pass
    per iteration. The fit is well defined even if a class never occurs or the training set is empty.
    """
    features_df = training_df.selectExpr(
        *(
            f"{signal.observed} AS signal_{index}"
            for index, signal in enumerate(SIGNALS)
        ),
        "label",
        "ts",
        "transaction_id",
    )
    with cached(features_df):
        signals_by_column = dict(zip(features_df.columns, SIGNALS))
        unsorted_sample, categorical_signals = run_concurrently(
            training_df.sparkSession,
            sample_by_hash(features_df, sample_rows, "transaction_id").toArrow,
            partial(
                fitted_choices,
                features_df,
                {
                    name: signal
                    for name, signal in signals_by_column.items()
                    if isinstance(signal, CategoricalSignal)
                },
            ),
        )
        sample = unsorted_sample.sort_by(
            [("ts", "ascending"), ("transaction_id", "ascending")]
        )
        signals = [
            categorical_signals.get(name) or signal.fitted(sample[name])
            for name, signal in signals_by_column.items()
        ]
        features, targets = _build_ordinal_examples(signals, sample, classes)
        penalty, initial_coefficients = _select_penalty(features, targets, classes)
        loss_fn = partial(
            _distributed_loss,
            features_df.drop("ts", "transaction_id"),
            signals,
            classes,
        )
        coefficients = minimise(
            loss_fn,
            _build_penalty_vector(penalty, len(initial_coefficients), classes),
            initial_coefficients,
            STEP_TOLERANCE,
        )

    terms, baselines, offset = {}, {}, 0
    for signal, values in zip(signals, sample.columns):
        signal_features = signal.inputs(values)
        weights = coefficients[offset : offset + signal_features.shape[1]]
        terms[signal.reason], baselines[signal.reason] = signal.term(weights), (
            signal_features @ weights
        ).sum() / max(len(sample), 1)
        offset += len(weights)
    return Model(
        terms, baselines, sorted(coefficients[offset:].tolist(), reverse=True), penalty
    )


def _build_ordinal_examples(
    signals: Sequence[Signal], rows: pa.Table | pa.RecordBatch, classes: int
) -> tuple[np.ndarray, ...]:
    """Return features and binary targets (label is above the boundary), with one example per row and class boundary."""
    features = np.hstack(
        [signal.inputs(values) for signal, values in zip(signals, rows.columns)]
    )
    boundary_indicators = np.tile(np.eye(classes - 1), (len(rows), 1))
    targets = rows["label"].to_numpy()[:, None] > np.arange(classes - 1)
    return (
        np.hstack([features.repeat(classes - 1, axis=0), boundary_indicators]),
        targets.ravel(),
    )


def _build_penalty_vector(penalty: float, num_params: int, classes: int) -> np.ndarray:
    return np.append(
        np.full(num_params - (classes - 1), penalty),
        np.full(classes - 1, INTERCEPT_PENALTY),
    )


def _select_penalty(
    features: np.ndarray, targets: np.ndarray, classes: int
) -> tuple[float, np.ndarray]:
    """Return the penalty with the lowest validation loss and the coefficients refitted with it on all examples.

    The examples must be in chronological order, as the most recent ones form the validation set.
    """
    split_index = int(len(targets) * (1 - VALIDATION_SHARE))
    num_params = features.shape[1]
    train_loss, validation_loss, full_loss = (
        partial(
            log_loss,
            features[subset],
            targets[subset],
            np.ones_like(targets[subset], float),
        )
        for subset in (slice(split_index), slice(split_index, None), slice(None))
    )
    fits, coefficients = {}, np.zeros(num_params)
    for penalty in PENALTIES:
        fits[penalty] = coefficients = minimise(
            train_loss,
            _build_penalty_vector(penalty, num_params, classes),
            coefficients,
            STEP_TOLERANCE,
        )
    best_penalty = min(PENALTIES, key=lambda penalty: validation_loss(fits[penalty])[0])
    return best_penalty, minimise(
        full_loss,
        _build_penalty_vector(best_penalty, num_params, classes),
        fits[best_penalty],
        STEP_TOLERANCE,
    )


def _distributed_loss(
    rows: DataFrame, signals: Sequence[Signal], classes: int, at: np.ndarray
) -> Derivatives:
    num_params = len(at)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + num_params + num_params**2)
        for batch in batches:
            features, targets = _build_ordinal_examples(signals, batch, classes)
            sums += np.concatenate(
                log_loss(features, targets, np.ones(len(targets)), at), axis=None
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = np.zeros(1 + num_params + num_params**2)
    sparse_totals = (
        rows.mapInArrow(sum_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    totals[sparse_totals[0].to_numpy()] = sparse_totals[1].to_numpy()
    return (
        totals[0],
        totals[1 : 1 + num_params],
        totals[1 + num_params :].reshape(num_params, num_params),
    )


def with_probabilities(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class."""
    exceedance_exprs = [
        f"1 / (1 + exp(-(log_odds + {sql_double(intercept)})))"
        for intercept in model.intercepts
    ]
    probabilities_sql = ", ".join(
        f"{p_at_least} - {p_above}"
        for p_at_least, p_above in pairwise(["1D", *exceedance_exprs, "0D"])
    )
    log_odds_df = rows.withColumn("log_odds", expr(" + ".join(model.terms.values())))
    return log_odds_df.withColumn(
        "probabilities", expr(f"array({probabilities_sql})")
    ).drop("log_odds")


def with_explanations(rows: DataFrame, model: Model, max_reasons: int) -> DataFrame:
    """Add the top reasons for a higher class as ``risk_factors``, with their ``contributions`` in descending order.

    A signal's contribution is its log-odds term minus its baseline. Only positive contributions are reported.
    """
    candidates = ", ".join(
        f"struct({term} - {sql_double(model.usual[reason])} AS excess, {sql_text(reason)} AS reason)"
        for reason, term in model.terms.items()
    )
    ranked_df = rows.withColumn(
        "ranked",
        expr(f"slice(sort_array(array({candidates}), false), 1, {max_reasons})"),
    )
    return ranked_df.withColumn(
        "main", expr("filter(ranked, signal -> signal.excess > 0)")
    ).select(
        *rows.columns,
        array_join("main.reason", REASON_SEPARATOR).alias("risk_factors"),
        expr("main.excess AS contributions"),
    )
