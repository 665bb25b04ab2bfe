"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and the corpus with no negative examples.

The corpus is a mixture of good and bad text. Given the class prior (the fraction of good text), the loss on bad text is
the loss on the corpus minus the prior times the loss on the trusted documents. Training minimises this unbiased risk
and keeps it non-negative, since a negative risk indicates overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The prior comes from best-bin estimation (Garg et al., 2021): an initial model separates trusted documents from the
corpus, and in its top score range, where bad text is absent, the ratio of corpus to trusted fractions equals the prior.

Features cover a text's surface form and how many of its hashed character and word n-grams appear in no trusted document.
Each family of duplicates counts as one document with its mean features; otherwise a good text would be learned as bad
just for being frequent.

The corpus is never sampled. Documents with equal scores affect the risk and its gradient only through their count and
mean transformed features, so Spark aggregates all rows into narrow score bins and re-bins them as the weights change.
"""

import itertools
import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    expr,
    floor,
    lit,
    percentile,
    rint,
)

from cardsift.functions.literals import sql_double
from cardsift.llm.descent import minimise_adam
from cardsift.llm.frames import (
    join_findings,
    document_key,
    small_batches,
    repartition_if_small,
    unwrap_rows,
    wrap_rows,
)
from cardsift.llm.lexicon import Lexicon, build_lexicon
from cardsift.llm.quality_features import (
    FEATURES,
    SURFACE_FEATURES,
    text_features_column,
)
from cardsift.operators.rows import with_columns_evaluated_once, sample_by_hash
from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

# Fraction trimmed from each tail to get a feature's typical range, for the trusted documents and for the mixed corpus.
TRUSTED_TAIL_FRACTION = 0.02
CORPUS_TAIL_FRACTION = 0.25
# Distance beyond the typical range is scaled by the width of that range, floored at this value.
MIN_FEATURE_SCALE = 0.1
SCORE_BINS = 1_000

# Gradient descent steps before which the corpus is re-binned; the weights change fastest early on.
_REBINNING_STEPS = frozenset({0, 4, 12, 30, 70, 140, 240, 350})
_BINS_PER_LOGIT = 8
# Beyond this margin a score is 0 or 1 to five decimal places, so narrow bins are unnecessary.
_SATURATION_MARGIN = 12
# With more tasks than this, partial sums are combined in a shuffle before being collected to the driver.
_COLLECTED_TASKS = 16


class FeatureBound(NamedTuple):
    """A lower or upper bound of a feature's typical range. ``unit`` is the scale, and is negative for a lower bound."""

    feature: int
    limit: float
    unit: float


@dataclass(frozen=True)
class QualityModel:
    """A linear model over how far features fall outside the bounds in ``edges``. An untrained model scores 0.5."""

    edges: tuple[FeatureBound, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = 0.0
    prior: float | None = None
    lexicon: Lexicon = field(default_factory=Lexicon)

    def score(self, features_col: str) -> Column:
        """Return a score from 0 to 1, where higher means more likely to be good quality."""
        terms = [sql_double(self.bias)]
        for weight, (feature, limit, scale) in zip(
            self.weights, self.edges, strict=True
        ):
            excess = f"({features_col}[{feature}] - {sql_double(limit)}) * {sql_double(1 / scale)}"
            terms.append(f"{sql_double(weight)} * tanh(greatest({excess}, 0))")
        return expr(f"(1 + tanh(({' + '.join(terms)}) / 2)) / 2")


class FitResult(NamedTuple):
    """A fitted model and the materialized ``doc_id``, ``document`` key and ``features`` of its training rows."""

    model: QualityModel
    measured: DataFrame


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    sample_rows: int = 20_000,
    lexicon_rows: int = 4_000,
) -> FitResult:
    """Fit a model from all documents and the ``doc_id`` values of known good ones. Each text is featurized once.

    The lexicon is built from at most ``lexicon_rows`` trusted documents, and the weights are fitted on at most
    ``sample_rows`` trusted rows and the entire corpus. Null, duplicate and unknown trusted ids have no effect.
    With fewer than two distinct trusted texts, the model is left untrained.
    """
    spark = documents.sparkSession
    lexicon = build_lexicon(documents, trusted_ids, lexicon_rows)
    with small_batches(spark):
        feature_struct = text_features_column(spark, "text", lexicon).alias("measures")
        keyed = repartition_if_small(documents).select(
            "doc_id", document_key().alias("document"), feature_struct
        )
        featurized = materialize(keyed.select("doc_id", "document", "measures.*"))
    corpus = _aggregate_families(featurized, trusted_ids)
    positives = _sample_feature_matrix(corpus.filter("is_trusted"), sample_rows)
    if len(positives) < 2:
        log.warning(
            "Too few trusted documents to learn from: every document scores 0.5"
        )
        return FitResult(QualityModel(), featurized)

    # Trusted bounds can flag values that trusted documents never have; corpus bounds, values that only they have.
    trusted_ranges = np.quantile(
        positives, [TRUSTED_TAIL_FRACTION, 1 - TRUSTED_TAIL_FRACTION], axis=0
    ).T.tolist()
    bounds = (
        *_build_feature_bounds(trusted_ranges),
        *_build_feature_bounds(_compute_corpus_ranges(corpus)),
    )
    with cached(unlabelled := corpus.select("features")):
        # With a prior of 0.5, the risk reduces to that of classifying trusted versus unlabelled documents.
        ranker = _minimise_risk(bounds, positives[::2], unlabelled, prior=0.5)
        prior = _estimate_prior(ranker, positives[1::2], unlabelled)
        log.info("Estimated share of good documents: %.3f", prior)
        return FitResult(
            replace(
                _minimise_risk(bounds, positives, unlabelled, prior), lexicon=lexicon
            ),
            featurized,
        )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5), replacing any columns with those names.

    The score depends only on the full ``text``, so null ids and duplicate rows need no special handling. A null text
    scores the same as an empty one, and empty input returns no rows.
    """
    return unwrap_rows(_featurize_and_score(documents, model), "score", "predicted")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, featurized: DataFrame | None = None
) -> DataFrame:
    """Keep the rows that ``score_quality`` predicts to be good, with only their original columns.

    If the model was fitted on these documents, pass ``FitResult.measured`` as ``featurized`` to reuse their features.
    """
    if featurized is None:
        return unwrap_rows(
            _featurize_and_score(documents, model).filter("predicted = 1")
        )
    rejected = (
        with_scores(featurized, model)
        .filter("predicted = 0")
        .select("document", "predicted")
        .distinct()
    )
    flagged = join_findings(
        wrap_rows(documents, document_key().alias("document")), materialize(rejected)
    )
    return unwrap_rows(flagged.filter("predicted IS NULL"))


def with_scores(featurized: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` to rows that already have ``features``."""
    scored = with_columns_evaluated_once(featurized, score=model.score("features"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _featurize_and_score(documents: DataFrame, model: QualityModel) -> DataFrame:
    features = text_features_column(documents.sparkSession, "text", model.lexicon)[
        "features"
    ].alias("features")
    return with_scores(wrap_rows(repartition_if_small(documents), features), model)


def _aggregate_families(featurized: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Materialize one row per duplicate ``family``, with its mean ``features`` and whether any member ``is_trusted``."""
    trusted = (
        trusted_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    means = array(*(avg(col("features")[i]) for i in range(len(FEATURES)))).cast(
        "array<float>"
    )
    by_family = lookup_join(
        featurized.drop("document"), trusted, ["doc_id"], "family"
    ).groupBy("family")
    return materialize(
        by_family.agg(
            means.alias("features"), bool_or("is_trusted").alias("is_trusted")
        )
    )


def _sample_feature_matrix(families: DataFrame, max_rows: int) -> np.ndarray:
    return _to_feature_matrix(
        sample_by_hash(families, max_rows, "family")
        .select("features")
        .toArrow()["features"]
    )


def _compute_corpus_ranges(corpus: DataFrame) -> Sequence[Sequence[float]]:
    # Rounding limits the number of distinct values, which bounds the memory used by exact percentiles.
    rounded = (
        rint(col("features")[feature] * 1e4) / 1e4 for feature in range(len(FEATURES))
    )
    quantiles = [CORPUS_TAIL_FRACTION, 1 - CORPUS_TAIL_FRACTION]
    return corpus.select(*(percentile(values, quantiles) for values in rounded)).first()


def _build_feature_bounds(ranges: Sequence[Sequence[float]]) -> Iterator[FeatureBound]:
    """Yield the bounds of each feature's range.

    N-gram features get no lower bound, so unusually familiar wording, as in a near duplicate of a trusted document,
    never affects the score.
    """
    for feature, (low, high) in enumerate(ranges):
        scale = max(high - low, MIN_FEATURE_SCALE)
        if feature < len(SURFACE_FEATURES):
            yield FeatureBound(feature, low, -scale)
        yield FeatureBound(feature, high, scale)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _cells(
    unlabelled: DataFrame,
    n_partitions: int,
    bounds: Sequence[FeatureBound],
    weights: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Bin rows by margin and largest transformed feature, and return each bin's mean design matrix row and row count."""
    width = len(weights)
    size = (2 * _SATURATION_MARGIN * _BINS_PER_LOGIT + 1) * width * width

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            design_matrix = _build_design_matrix(
                bounds, _to_feature_matrix(batch["features"])
            )
            margin_bins = (
                (design_matrix @ weights).clip(-_SATURATION_MARGIN, _SATURATION_MARGIN)
                + _SATURATION_MARGIN
            ) * _BINS_PER_LOGIT
            bin_ids = margin_bins.astype(int) * width + design_matrix[:, :-1].argmax(
                axis=1
            )
            sums += np.bincount(
                np.add.outer(bin_ids * width, np.arange(width)).ravel(),
                design_matrix.ravel(),
                size,
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = unlabelled.select("features").mapInArrow(
        compute_partial_sums, "place bigint, value double"
    )
    if n_partitions > _COLLECTED_TASKS:
        partial_sums = partial_sums.groupBy("place").sum("value")
    indices, values = (column.to_numpy() for column in partial_sums.toArrow())
    sums = np.bincount(indices, values, size).reshape(-1, width)
    sums = sums[sums[:, -1] > 0]
    return sums / sums[:, -1:], sums[:, -1]


def _build_design_matrix(
    bounds: Sequence[FeatureBound], features: np.ndarray
) -> np.ndarray:
    """Transform a feature matrix into model inputs: one column per bound, and a final column of ones for the bias."""
    design_matrix = np.ones((len(features), len(bounds) + 1))
    for i, (feature, limit, scale) in enumerate(bounds):
        design_matrix[:, i] = np.tanh(
            np.maximum((features[:, feature] - limit) / scale, 0)
        )
    return design_matrix


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(features), float).reshape(-1, len(FEATURES))


def _minimise_risk(
    bounds: tuple[FeatureBound, ...],
    positives: np.ndarray,
    unlabelled: DataFrame,
    prior: float,
) -> QualityModel:
    """Fit a model by minimising the non-negative PU risk.

    With the sigmoid loss, the mean score is the loss of labelling documents bad, and one minus the mean score is the
    loss of labelling them good.
    """
    trusted, corpus, step_counter = (
        (_build_design_matrix(bounds, positives), np.ones(len(positives))),
        None,
        itertools.count(),
    )
    l2_penalty, n_partitions = (
        min(1e-3, 0.1 / len(positives)),
        unlabelled.rdd.getNumPartitions(),
    )

    def mean_score_and_gradient(
        design_matrix: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(design_matrix @ weights)
        fractions = counts / counts.sum()
        return scores @ fractions, (scores * (1 - scores) * fractions) @ design_matrix

    def gradient(weights: np.ndarray) -> np.ndarray:
        nonlocal corpus
        if next(step_counter) in _REBINNING_STEPS:
            corpus = _cells(unlabelled, n_partitions, bounds, weights)
        trusted_score, trusted_grad = mean_score_and_gradient(*trusted, weights)
        corpus_score, corpus_grad = mean_score_and_gradient(*corpus, weights)
        negative_class_risk, negative_class_grad = (
            corpus_score - prior * trusted_score,
            corpus_grad - prior * trusted_grad,
        )
        return (
            -prior * trusted_grad
            + (negative_class_risk > 0) * negative_class_grad
            + l2_penalty * weights
        )

    *weights, bias = minimise_adam(
        gradient, np.zeros(len(bounds) + 1), steps=400, rate=0.2
    ).tolist()
    return QualityModel(bounds, tuple(weights), bias, prior)


def _estimate_prior(
    ranker: QualityModel, positives: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior as the ratio of the corpus fraction to the trusted fraction above a score threshold.

    The threshold is chosen to minimise the ratio's upper confidence bound.
    """
    corpus_counts = np.zeros(SCORE_BINS + 1)
    for score_bin, count in (
        corpus.groupBy(floor(ranker.score("features") * SCORE_BINS)).count().collect()
    ):
        corpus_counts[score_bin] = count
    scores = _sigmoid(
        _build_design_matrix(ranker.edges, positives) @ [*ranker.weights, ranker.bias]
    )
    trusted_counts = np.bincount(
        (scores * SCORE_BINS).astype(int), minlength=SCORE_BINS + 1
    )

    corpus_above, trusted_above = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (corpus_counts, trusted_counts)
    )
    corpus_above = corpus_above[trusted_above > 0]
    trusted_above = trusted_above[trusted_above > 0]
    # Dvoretzky-Kiefer-Wolfowitz error margin for both fractions, at 90% confidence.
    margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * counts.sum()))
        for counts in (corpus_counts, trusted_counts)
    )
    best_bin = np.argmin((corpus_above + margin) / trusted_above)
    # On average, k / (n + 1) of all good documents score above the k-th highest of n trusted documents.
    good_above = trusted_above[best_bin] * len(positives) / (len(positives) + 1)
    return float(min(corpus_above[best_bin] / good_above, 1.0))
