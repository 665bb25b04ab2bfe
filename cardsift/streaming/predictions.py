"""Streaming jobs that monitor the classifiers: prediction outcomes as labels arrive, and model call metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from cardsift.functions.clock import MICROS_PER_DAY, epoch_micros
from cardsift.functions.labels import outcome
from cardsift.operators.classification import parse_replies
from cardsift.operators.rows import build_range_filter
from cardsift.operators.skew import lookup_join
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_feed, stream_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.scratch import cached, materialize
from cardsift.streaming.memory import (
    RecentRowsState,
    DeduplicationState,
    accumulate_totals,
)
from cardsift.streaming.runner import AVAILABLE_NOW, Pace, run_stream, store_batch

OUTAGE_MIN_FAILURES = 3

_PREDICTION_COLUMNS = (
    "prediction_id",
    "transaction_id",
    "model_version",
    "classification",
)
_LABEL_COLUMNS = ("transaction_id", "true_label")


def stream_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_before: int = 7,
    days_after: int = 30,
    spare_days: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Evaluate each prediction as soon as it and its label have both arrived, and append it to ``outcomes``.

    A label matches if it is dated from ``days_before`` days before the prediction to ``days_after`` days after it.
    State expires once the other stream is ``spare_days`` past that interval. Later arrivals are still matched against
    the source feed, so ``spare_days`` trades state size against rereads and never changes the result.
    """
    outputs = Outputs(spark, output_dir)
    outcomes_table = outputs.table("outcomes", sort_by="prediction_id")
    before_micros, after_micros, grace_micros = (
        days * MICROS_PER_DAY for days in (days_before, days_after, spare_days)
    )
    prediction_state, label_state = (
        RecentRowsState(outputs.table(name, sort_by="transaction_id"), grace_micros)
        for name in ("recent_predictions", "recent_labels")
    )

    def read_all_labels() -> DataFrame:
        return _select_labels(read_feed(spark, data_dir, "ground_truth"))

    def read_all_predictions() -> DataFrame:
        return _select_predictions(read_feed(spark, data_dir, "recorded_predictions"))

    def evaluate(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        label_lookup_df = labels_df.withColumnRenamed("micros", "labeled")
        joined_df = lookup_join(
            predictions_df, label_lookup_df, ["transaction_id"], "prediction_id"
        )
        in_range_df = joined_df.filter(
            f"labeled - micros BETWEEN {-before_micros} AND {after_micros}"
        )
        return in_range_df.withColumn(
            "outcome", outcome("true_label", "classification")
        ).selectExpr(
            *_PREDICTION_COLUMNS[:-1],
            "true_label AS truth",
            "classification AS prediction",
            "outcome",
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = materialize(batch_df.distinct())
        predictions_df = arrivals_df.filter("prediction_id IS NOT NULL").select(
            *_PREDICTION_COLUMNS, "micros"
        )
        labels_df = arrivals_df.filter("prediction_id IS NULL").select(
            *_LABEL_COLUMNS, "micros"
        )
        (min_predicted_at, max_predicted_at), (min_labeled_at, max_labeled_at) = (
            df.selectExpr("min(micros)", "max(micros)").first()
            for df in (predictions_df, labels_df)
        )

        outcomes_df = evaluate(predictions_df, labels_df)
        if label_state.table.exists and min_predicted_at is not None:
            key_filter = build_range_filter(predictions_df, "transaction_id")
            outcomes_df = outcomes_df.union(
                evaluate(
                    predictions_df,
                    label_state.since(
                        min_predicted_at - before_micros, key_filter, read_all_labels
                    ),
                )
            )
        if prediction_state.table.exists and min_labeled_at is not None:
            key_filter = build_range_filter(labels_df, "transaction_id")
            outcomes_df = outcomes_df.union(
                evaluate(
                    prediction_state.since(
                        min_labeled_at - after_micros, key_filter, read_all_predictions
                    ),
                    labels_df,
                )
            )
        if outcomes_table.exists:
            outcomes_df = materialize(outcomes_df.distinct())
            stored_df = outcomes_table.read(
                build_range_filter(outcomes_df, "prediction_id")
            )
            outcomes_df = outcomes_df.join(stored_df, "prediction_id", "left_anti")

        store_batch(outcomes_table, outcomes_df, batch_id)
        run_concurrently(
            spark,
            partial(
                label_state.add,
                labels_df,
                batch_id,
                (
                    None
                    if max_predicted_at is None
                    else max_predicted_at - before_micros - grace_micros
                ),
            ),
            partial(
                prediction_state.add,
                predictions_df,
                batch_id,
                (
                    None
                    if max_labeled_at is None
                    else max_labeled_at - after_micros - grace_micros
                ),
            ),
        )

    stream_df = _select_predictions(
        stream_input(spark, data_dir, "recorded_predictions", pace.files_per_batch)
    ).unionByName(
        _select_labels(
            stream_input(spark, data_dir, "ground_truth", pace.files_per_batch)
        ),
        allowMissingColumns=True,
    )
    run_stream(stream_df, outputs.path("_checkpoints/outcomes"), process_batch, pace)
    return outcomes_table.read()


def stream_token_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate calls, failures and tokens per model version into ``token_rate`` to detect outages and overruns.

    Uses one-hour windows that slide every 15 minutes. A window is flagged as an outage if at least three calls, and at
    least half of all calls, failed. Each call is counted once, no matter how late it or its duplicates arrive.
    """
    outputs = Outputs(spark, output_dir)
    rates_table = outputs.keyed_table("token_rate", "window_start", "model_version")
    dedup_state = DeduplicationState(
        outputs.table("token_rate_ids", sort_by="micros"), "call_id", "called_at"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_calls_df = dedup_state.new_in(batch_df)
        with cached(new_calls_df):
            windowed_df = new_calls_df.withColumn(
                "window", window("called_at", "60 minutes", "15 minutes")
            ).selectExpr(
                "window.start AS window_start",
                "model_version",
                "1L AS calls",
                "bigint(error_code IS NOT NULL) AS failed",
                "total_tokens",
            )
            totals_df = accumulate_totals(
                windowed_df,
                rates_table.read() if rates_table.exists else None,
                rates_table.key,
            )
            outage_expr = (
                f"failed >= {OUTAGE_MIN_FAILURES} AND 2 * failed >= calls AS outage"
            )
            store_batch(rates_table, totals_df.selectExpr("*", outage_expr), batch_id)
            dedup_state.add(new_calls_df, batch_id)

    parsed_calls_df = parse_replies(
        stream_input(spark, data_dir, "model_calls", pace.files_per_batch)
    )
    stream_df = parsed_calls_df.select(
        "call_id", "called_at", "model_version", "error_code", "total_tokens"
    )
    run_stream(stream_df, outputs.path("_checkpoints/token_rate"), process_batch, pace)
    return rates_table.read()


def _select_predictions(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.select(
        *_PREDICTION_COLUMNS, epoch_micros("predicted_at").alias("micros")
    )


def _select_labels(ground_truth_df: DataFrame) -> DataFrame:
    return ground_truth_df.select(
        *_LABEL_COLUMNS, epoch_micros("labeled_at").alias("micros")
    )
