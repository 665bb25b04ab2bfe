"""Model inference from Spark tasks, with retries and rate limiting."""

import math
import random
import threading
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cardsift.functions.replies import normalize_label
from cardsift.inference.pacing import AdaptiveRateLimiter
from cardsift.inference.service import ModelService, Request, parse_reply
from cardsift.operators.skew import use_all_cores

# Result columns produced for each request.
_RESULT_SCHEMA = pa.schema(
    {
        "reply_text": pa.string(),
        "input_tokens": pa.int64(),
        "output_tokens": pa.int64(),
        "total_tokens": pa.int64(),
        "attempts": pa.int32(),
        "error": pa.string(),
        "throttled": pa.int32(),
        "pace": pa.float64(),
    }
)
RATE_LIMIT_COLUMNS = ("throttled", "pace")
REPLY_COLUMNS = (
    *(name for name in _RESULT_SCHEMA.names if name not in RATE_LIMIT_COLUMNS),
    "classification",
)


def run_inference(
    df: DataFrame,
    prompt: Column,
    model: ModelService,
    passthrough_columns: Sequence[Column | str] = (),
    pace: float = math.inf,
    has_enough_partitions: bool = False,
) -> DataFrame:
    """Send each row's prompt to the model and return ``transaction_id``, ``passthrough_columns`` and the results.

    The results are ``reply_text``, the token counts, ``attempts``, ``error`` and the normalized ``classification``.
    A permanently failed request has null text and an error, and does not affect other rows. Every action on the result
    and every task retry repeats the calls, so filter first and write the result to storage before using it.

    ``throttled`` counts the rate-limited attempts, and ``pace`` is the task's adapted rate at that point, in calls per
    second. Pass it to a later run so that its tasks don't have to be throttled to rediscover the rate.

    Set ``has_enough_partitions`` if ``df`` is already well partitioned; it is then shuffled only if the model has limits.
    """
    tasks = model.tasks(df.sparkSession.sparkContext.defaultParallelism)
    if model.is_limited:
        df = df.repartition(tasks)
    elif not has_enough_partitions:
        df = use_all_cores(df, by=["transaction_id"])

    requests_df = df.select(
        "transaction_id", *passthrough_columns, prompt.alias("prompt")
    )
    schema = StructType([*requests_df.schema[:-1], *from_arrow_schema(_RESULT_SCHEMA)])
    results_df = requests_df.mapInArrow(
        partial(_infer_batches, model, tasks, pace), schema
    )
    return results_df.withColumn("classification", normalize_label("reply_text"))


def _infer_batches(
    model: ModelService, tasks: int, pace: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    caller = _ModelCaller(model, tasks, pace)
    with ThreadPoolExecutor(model.threads) as pool:
        map_fn = map if model.threads == 1 else pool.map
        for batch in filter(len, batches):
            results = map_fn(
                caller.answer,
                batch["transaction_id"].to_pylist(),
                batch["prompt"].to_pylist(),
            )
            passthrough = batch.drop_columns("prompt")
            yield pa.record_batch(
                [*passthrough.columns, *zip(*results, strict=True)],
                pa.schema([*passthrough.schema, *_RESULT_SCHEMA]),
            )


class _ModelCaller:
    """Calls the model for one task, with thread-local clients, bounded retries and a shared rate limiter."""

    def __init__(self, model: ModelService, tasks: int, pace: float):
        self._model = model
        quotas = (model.requests_per_minute, model.tokens_per_minute)
        self._pacer = AdaptiveRateLimiter(
            *(60 * tasks / (quota or math.inf) for quota in quotas), pace
        )
        self._thread = threading.local()
        self._lock = threading.Lock()
        self._failures_in_a_row = 0
        self._answered_at = time.monotonic()

    def answer(self, request_id: int, prompt: str) -> tuple:
        """Send one request with retries and return a row matching ``_RESULT_SCHEMA``."""
        model = self._model
        if not hasattr(self._thread, "client"):
            self._thread.client = model.connect()
        request = Request(request_id, prompt, model.temperature, model.max_tokens)
        attempt = throttle_count = failure_count = 0
        while True:
            attempt += 1
            started_at = self._pacer.wait_turn(
                request.input_tokens() + request.max_tokens
            )
            try:
                response = parse_reply(self._thread.client(request))
            except Exception as error:
                is_retryable = getattr(error, "retryable", True)
                if getattr(error, "throttled", False):
                    throttle_count += 1
                    self._pacer.throttled(started_at, getattr(error, "retry_after", 0))
                    if (
                        is_retryable
                        and started_at - self._answered_at < model.patience_seconds
                    ):
                        continue
                failure_count += 1
                if failure_count == model.max_attempts or not is_retryable:
                    self._count_failure(error)
                    return (
                        None,
                        0,
                        0,
                        0,
                        attempt,
                        f"{type(error).__name__}: {error}",
                        throttle_count,
                        self._pacer.rate,
                    )
                self._back_off(failure_count, error)
            else:
                self._pacer.answered()
                self._failures_in_a_row, self._answered_at = 0, started_at
                return *response, attempt, None, throttle_count, self._pacer.rate

    def _back_off(self, failure_count: int, error: Exception) -> None:
        jittered_delay = (
            self._model.backoff_seconds
            * 2 ** (failure_count - 1)
            * random.uniform(0.5, 1)
        )
        if delay := max(jittered_delay, getattr(error, "retry_after", 0)):
            time.sleep(delay)

    def _count_failure(self, error: Exception) -> None:
        with self._lock:
            self._failures_in_a_row += 1
        if self._failures_in_a_row >= (self._model.max_failures_in_a_row or math.inf):
            raise RuntimeError(
                f"{self._model.name} failed {self._failures_in_a_row} requests in a row"
            ) from error
