"""Structured Streaming jobs for card transactions."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, zeroifnull

from cardsift.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    epoch_micros,
    hour_start,
    timestamp_sql_from_micros,
)
from cardsift.functions.money import cents, try_cast_cents
from cardsift.inference import stand_ins
from cardsift.inference.replies import ReplyStore
from cardsift.inference.service import ModelService
from cardsift.operators.profiles import (
    HISTORY_COLUMNS,
    merge_habit_aggregates,
    attach_profiles,
    build_profiles_from_aggregates,
    aggregate_habits,
)
from cardsift.operators.rows import build_range_filter, compute_value_ranges, in_ranges
from cardsift.operators.scoring import with_both_scores, with_risk_score
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_feed, read_input, stream_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.scratch import cached, materialize
from cardsift.streaming.memory import (
    RecentRowsState,
    DeduplicationState,
    accumulate_totals,
)
from cardsift.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_to_files,
    run_stream,
    store_batch,
)

log = logging.getLogger(__name__)


def score_stream(
    stream: DataFrame,
    profiles: DataFrame,
    on_missing: str = "keep",
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute operational and behavioral scores and bands using a stream-static join with customer profiles.

    The query is stateless, so it needs no watermark, supports any sink and matches batch scoring. Profiles too large
    to broadcast are read once and not refreshed while the stream runs. In that case, skewed customer keys found in
    ``history`` are distributed across multiple tasks.
    """
    return with_both_scores(
        attach_profiles(stream, profiles, on_missing, traffic=history)
    ).select(
        "transaction_id",
        "customer_id",
        "risk_score",
        "operational_band",
        "behavioral_score",
        "behavioral_band",
    )


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    on_missing: str = "keep",
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming transactions against the stored profiles using both rule sets.

    Every input row, including duplicates and late rows, is appended exactly once to the ``scored_transactions``
    Parquet directory. ``on_missing`` controls how rows without a profile are handled: "keep", "drop" or "error".
    """
    outputs = Outputs(spark, output_dir)
    stream, profiles, history = run_concurrently(
        spark,
        partial(
            stream_input, spark, data_dir, "card_transactions", pace.files_per_batch
        ),
        partial(read_input, spark, data_dir, "customer_profiles"),
        partial(read_feed, spark, data_dir, "card_transactions"),
    )
    output_path = outputs.path("scored_transactions")
    checkpoint = outputs.path("_checkpoints/scored_transactions")
    return append_to_files(
        score_stream(stream, profiles, on_missing, history),
        output_path,
        checkpoint,
        pace,
    )


def stream_classify_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.SCORE_STUB,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run version 2 classification on incoming transactions, avoiding paid model calls for duplicates.

    Stored replies act as deduplication state: a transaction with a reply is never resent, however late a duplicate
    arrives. If a request fails permanently, the transaction gets a null label and is retried on redelivery. Each
    model has its own replies and checkpoint, so a new model starts from the first file.
    """
    outputs = Outputs(spark, output_dir)
    replies = ReplyStore(outputs, "v2", model, name="streamed_replies")

    def classify_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replies.answer(batch_df)

    stream = stream_input(spark, data_dir, "card_transactions", pace.files_per_batch)
    run_stream(
        stream, outputs.path(f"{replies.folder}/_checkpoint"), classify_batch, pace
    )
    return replies.final().select(
        "transaction_id", "risk_score", "classification", "output_tokens"
    )


def stream_hourly_risk_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    late_after_hours: int = 24,
    spare_days: int = 2,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally aggregate counts and amounts by payment hour and risk band into ``hourly_risk``.

    Transactions received more than ``late_after_hours`` after payment are routed to ``late_transactions`` instead.
    Lateness depends only on the row's own timestamps. Duplicates share a ``received_at``, so IDs expire from the
    deduplication state ``spare_days`` after it. If a row arrives beyond that retention period, its hour is recomputed
    from the source feed, so results do not depend on file order or batch boundaries.
    """
    outputs = Outputs(spark, output_dir)
    hourly_table = outputs.keyed_table("hourly_risk", "hour_start", "rule_label")
    late_table = outputs.keyed_table("late_transactions", "transaction_id")
    retention_micros = spare_days * MICROS_PER_DAY
    dedup_state = RecentRowsState(
        outputs.table("recent_transactions", sort_by="micros"), retention_micros
    )
    is_late = expr(f"received_at > ts + INTERVAL {late_after_hours} HOURS")

    def score_on_time_rows(transactions: DataFrame) -> DataFrame:
        scored_df = with_risk_score(transactions.filter(~is_late)).select(
            "transaction_id",
            epoch_micros("received_at").alias("micros"),
            hour_start("ts").alias("hour_start"),
            "rule_label",
            "amount",
        )
        return scored_df.distinct()

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        new_df = score_on_time_rows(batch_df)
        existing_df = hourly_table.read() if hourly_table.exists else None
        min_micros, max_micros = batch_df.select(
            epoch_micros("min(received_at)"), epoch_micros("max(received_at)")
        ).first()
        if dedup_state.table.exists:
            new_df = new_df.join(
                dedup_state.read(col("micros").between(min_micros, max_micros)),
                "transaction_id",
                "left_anti",
            )
        if min_micros is not None and min_micros < dedup_state.horizon:
            log.warning(
                "Transactions came far out of order: their hours are counted again from the feed"
            )
            stale_hours_df = materialize(
                new_df.filter(col("micros") < dedup_state.horizon)
                .select("hour_start")
                .distinct()
            )
            hour_ranges = compute_value_ranges(
                stale_hours_df, epoch_micros("hour_start")
            )
            ts_filter = in_ranges(
                "ts",
                (
                    (
                        timestamp_sql_from_micros(low),
                        timestamp_sql_from_micros(high + MICROS_PER_HOUR),
                    )
                    for low, high in hour_ranges
                ),
            )
            feed_df = read_feed(spark, data_dir, "card_transactions").filter(ts_filter)
            rescored_df = score_on_time_rows(feed_df).join(
                stale_hours_df, "hour_start", "left_semi"
            )
            new_df = materialize(
                new_df.join(stale_hours_df, "hour_start", "left_anti").unionByName(
                    rescored_df
                )
            )
            existing_df = existing_df.join(stale_hours_df, "hour_start", "left_anti")
        measures_df = new_df.select(
            *hourly_table.key,
            expr("1L AS n"),
            zeroifnull(cents()).alias("amount_cents"),
        )
        store_batch(
            hourly_table,
            accumulate_totals(measures_df, existing_df, hourly_table.key),
            batch_id,
        )
        dedup_state.add(
            new_df.select("transaction_id", "micros"),
            batch_id,
            None if max_micros is None else max_micros - retention_micros,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_late_rows = partial(
            store_batch, late_table, batch_df.filter(is_late).distinct(), batch_id
        )
        run_concurrently(
            spark, partial(update_hourly_totals, batch_df, batch_id), write_late_rows
        )

    stream = stream_input(spark, data_dir, "card_transactions", pace.files_per_batch)
    run_stream(stream, outputs.path("_checkpoints/hourly_risk"), process_batch, pace)
    return hourly_table.read().withColumn(
        "amount_cents", try_cast_cents("amount_cents")
    )


def stream_profile_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the customer ``profiles`` table from transactions arriving in any order.

    Each micro-batch merges its aggregates into its customers' ``habit_tallies`` and upserts only those customers'
    profiles. The result always matches a full rebuild.
    """
    outputs = Outputs(spark, output_dir)
    aggregates_table = outputs.keyed_table(
        "habit_tallies", "customer_id", "habit", "value", sort_by="customer_id"
    )
    profiles_table = outputs.keyed_table(
        "profiles", "customer_id", sort_by="customer_id"
    )
    dedup_state = DeduplicationState(
        outputs.table("profiled_ids", sort_by="micros"), "transaction_id", "received_at"
    )

    def update_profiles(batch_df: DataFrame, batch_id: int) -> None:
        new_df = dedup_state.new_in(batch_df)
        with cached(new_df):
            aggregates_df = aggregate_habits(new_df)
            if aggregates_table.exists:
                candidates_df = aggregates_table.read(
                    build_range_filter(new_df, "customer_id")
                )
                existing_df = candidates_df.join(
                    new_df.select("customer_id").distinct(), "customer_id"
                )
                aggregates_df = merge_habit_aggregates(
                    aggregates_df.unionByName(existing_df)
                )
            # Write profiles first: if the job fails between the writes, the retry must see the pre-batch aggregates.
            with cached(aggregates_df):
                store_batch(
                    profiles_table,
                    build_profiles_from_aggregates(aggregates_df),
                    batch_id,
                )
                store_batch(aggregates_table, aggregates_df, batch_id)
            dedup_state.add(new_df, batch_id)

    raw_stream = stream_input(
        spark, data_dir, "card_transactions", pace.files_per_batch
    )
    stream = raw_stream.filter("customer_id IS NOT NULL").select(
        *HISTORY_COLUMNS, "ts", "received_at"
    )
    run_stream(stream, outputs.path("_checkpoints/profiles"), update_profiles, pace)
    return profiles_table.read()
