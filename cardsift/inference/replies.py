"""Checkpoint model responses so that an interrupted or partially failed run resumes without repeating paid calls."""

import hashlib
import logging
import math
import re
import threading
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from cardsift.functions.hashing import row_hash
from cardsift.functions.prompts import TEMPLATES
from cardsift.inference.calls import RATE_LIMIT_COLUMNS, REPLY_COLUMNS, run_inference
from cardsift.inference.portions import (
    MAX_CONCURRENT_CHUNKS,
    iter_chunks,
    rows_per_file,
    process_chunks,
)
from cardsift.inference.service import ModelService
from cardsift.operators.classification import guidance_columns
from cardsift.operators.rows import build_range_filter, repeated
from cardsift.operators.skew import use_all_cores
from cardsift.sources.outputs import Outputs
from cardsift.sources.scratch import fresh_folder

log = logging.getLogger(__name__)

# ``facts`` is a hash of the request fields, so a corrected transaction or an updated profile triggers a new call.
REQUEST_KEY = ["transaction_id", "facts"]

_MAX_COPIES_SQL = "coalesce(max(copies), 0) AS most_copies"
# When throttled, the request rate oscillates around the granted rate, so average it. Otherwise the peak was granted.
_GRANTED_RATE_SQL = "if(sum(throttled) > 0, 1 / avg(nullif(1 / pace, 0)), max(nullif(pace, double('inf')))) AS pace"


class InferenceResult(NamedTuple):
    """Result of an inference run. It reads only stored files and never rescans the input or calls the model.

    Attributes:
        requests: One row per request, with its key, the version's ``guidance_columns``, the number of identical input
            rows (``copies``) and the ``REPLY_COLUMNS``.
        failures: Number of requests with an ``error`` and no response.
        most_copies: Maximum value of ``copies``.
    """

    requests: DataFrame
    failures: int
    most_copies: int

    def rows(self) -> DataFrame:
        """Expand the deduplicated requests back to one row per input row."""
        return repeated(self.requests, "copies", self.most_copies)


class ReplyStore:
    """Persistent cache of one model's responses to one classifier version's prompt.

    Each combination of model name, prompt version and sampling settings has its own table under ``models``, so
    responses from a stub or an earlier model are never reused for the current one.

    The request rate granted by the service is committed with the responses and seeds the next chunk or run.
    """

    def __init__(
        self, outputs: Outputs, version: str, model: ModelService, name: str = "replies"
    ):
        self.version = version
        self._outputs = outputs
        self._model = model
        self._template = TEMPLATES[version]
        self.origin = {
            "model": model.name,
            "prompt_version": self._template.version,
            "temperature": model.temperature,
            "max_tokens": model.max_tokens,
        }
        digest = hashlib.sha256(repr(self.origin).encode()).hexdigest()[:12]
        self.folder = f"models/{re.sub('[^A-Za-z0-9]+', '-', model.name)}-{digest}"
        self.table = outputs.table(f"{self.folder}/{name}_{version}")
        self._tasks = model.tasks(outputs.spark.sparkContext.defaultParallelism)
        self._fields = [
            *self._template.fields,
            *(["customer_id"] if self._template.needs_profile else []),
        ]
        self._committing = threading.Lock()

    def answer(
        self, df: DataFrame, row_count: int | None = None, unique_ids: bool = False
    ) -> InferenceResult:
        """Call the model once for each distinct row without a cached response, and store the results.

        The input fields are read once: columns needed for predictions are passed through the call, and failures are
        counted during the write. At most ``requests_per_commit`` calls are uncommitted at any time, which bounds the
        work lost to an interruption. Pass ``row_count`` to avoid counting the input, and set ``unique_ids`` if the
        transaction ids are unique to skip the deduplication shuffle when requests are queued.
        """
        run_id = self.table.revision
        input_df = df.select("transaction_id", *self._fields)
        is_queued = (
            self.table.exists
            or (row_count or df.count()) > self._model.requests_per_commit
        )
        if is_queued and unique_ids:
            requests = input_df.selectExpr("*", "1L AS copies")
        else:
            # Direct calls run best with one task per core. A queue can be any size and is repartitioned later.
            partitioned_df = (
                input_df
                if is_queued
                else use_all_cores(input_df, by=["transaction_id"])
            )
            requests = partitioned_df.groupBy(input_df.columns).agg(
                expr("count(1) AS copies")
            )
        if is_queued:
            return self._answer_in_portions(requests, df, run_id)
        metrics = self._ask(requests, self._model, run_id)
        return InferenceResult(
            self.table.read(), metrics["failures"], metrics["most_copies"]
        )

    def record_failures(self, result: InferenceResult) -> None:
        """Write the ``failed_requests_<version>`` table and the ``calls_<version>.json`` report.

        The report includes the failure count and the number of throttled calls across all runs.
        """
        table = self._outputs.table(f"failed_requests_{self.version}")
        failed_df = result.requests.filter("error IS NOT NULL").select(
            "transaction_id", "attempts", "error"
        )
        if result.failures:
            log.warning(
                "%d requests of %s got no answer; a rerun sends only those",
                result.failures,
                self.version,
            )
            table.replace(failed_df)
        else:
            table.adopt([], failed_df.schema)
        rate_stats = {
            name: self.table.notes.get(name)
            for name in ("throttled_calls", "granted_per_minute")
        }
        self._outputs.report(
            f"calls_{self.version}",
            {**self.origin, "failed_requests": result.failures, **rate_stats},
        )

    def final(self) -> DataFrame:
        """Return one row per request across all runs: its successful response, or else one row with an ``error``."""
        if self.table.revision == 1:
            return self.table.read()
        succeeded_df = self.table.read(isnull("error"))
        failed_df = self.table.read(isnotnull("error"))
        return succeeded_df.unionByName(
            failed_df.dropDuplicates(REQUEST_KEY).join(
                succeeded_df, REQUEST_KEY, "left_anti"
            )
        )

    def _answer_in_portions(
        self, requests: DataFrame, df: DataFrame, run_id: int
    ) -> InferenceResult:
        """Split requests into cache hits and a queue of small files in one write, then process the queue in chunks."""
        spark = self._outputs.spark
        queue_dir = fresh_folder(self._outputs.spark)
        observation = Observation()
        cores = spark.sparkContext.defaultParallelism
        job_models = self._model.shares(MAX_CONCURRENT_CHUNKS, cores)
        chunk_size = job_models[0].requests_per_commit
        if not self.table.exists:
            self.table.adopt(
                [],
                self._replies_to(requests, self._model, run_id)
                .drop(*RATE_LIMIT_COLUMNS)
                .schema,
            )
        id_range_filter = (
            build_range_filter(df, "transaction_id")
            if self.table.folders
            else lit(False)
        )
        stored_df = self.table.read(isnull("error") & id_range_filter)
        keyed_df = requests.withColumn("facts", row_hash(*self._fields))
        # The hash does not compress and would take up a third of the queue, so drop it and recompute it later.
        joined_df = keyed_df.join(
            stored_df.select(*REQUEST_KEY, *REPLY_COLUMNS, "run"), REQUEST_KEY, "left"
        ).drop("facts")
        observed_df = joined_df.observe(
            observation, expr("count_if(run IS NULL) AS pending"), expr(_MAX_COPIES_SQL)
        )
        state_df = observed_df.selectExpr(
            "*", "if(run IS NULL, 'pending', 'answered') AS state"
        )
        write_options = {"maxRecordsPerFile": rows_per_file(job_models, cores)}
        if self.table.folders:
            state_df.write.options(**write_options).parquet(
                queue_dir, partitionBy="state"
            )
        else:
            # Every request is pending, so write that partition directly and avoid the per-task sort of partitionBy.
            observed_df.write.options(**write_options).parquet(
                f"{queue_dir}/state=pending"
            )

        def process_chunk(chunk_df: DataFrame, job_model: ModelService) -> int:
            return self._ask(chunk_df, job_model, run_id, is_spread=True)["failures"]

        queue_df = spark.read.schema(state_df.schema).parquet(queue_dir)
        pending_df = queue_df.filter("state = 'pending'").select(requests.columns)
        failures = 0
        if observation.get["pending"] > self._model.requests_per_commit:
            failures = process_chunks(
                spark, iter_chunks(pending_df, chunk_size), job_models, process_chunk
            )
        elif observation.get["pending"]:
            failures = self._ask(pending_df, self._model, run_id)["failures"]
        new_df = self.table.read(col("run") == run_id)
        reused_df = queue_df.filter("state = 'answered'").withColumns(
            self._derived_columns()
        )
        return InferenceResult(
            new_df.union(reused_df.select(new_df.columns)),
            failures,
            observation.get["most_copies"],
        )

    def _ask(
        self,
        requests: DataFrame,
        model: ModelService,
        run_id: int,
        is_spread: bool = False,
    ) -> dict[str, int]:
        """Call the model, commit the responses and return metrics, including ``failures`` and ``most_copies``."""
        replies = self._replies_to(requests, model, run_id, is_spread)
        observation = Observation()
        metric_exprs = (
            "count(error) AS failures",
            "zeroifnull(sum(throttled)) AS throttled",
            _MAX_COPIES_SQL,
            _GRANTED_RATE_SQL,
        )
        output_df = replies.observe(
            observation, expr("count(1) AS replies"), *map(expr, metric_exprs)
        ).drop(*RATE_LIMIT_COLUMNS)
        staging_dir = self.table.stage(output_df)
        with self._committing:
            rate_stats = {
                "throttled_calls": self.table.notes.get("throttled_calls", 0)
                + observation.get["throttled"]
            }
            if task_rate := observation.get["pace"]:
                rate_stats["granted_per_minute"] = round(60 * self._tasks * task_rate)
            self.table.append_staged(
                staging_dir,
                output_df.schema,
                observation.get["replies"],
                **self.origin,
                **rate_stats,
            )
            self.table.merge_appends()
        return observation.get

    def _replies_to(
        self,
        requests: DataFrame,
        model: ModelService,
        run_id: int,
        is_spread: bool = False,
    ) -> DataFrame:
        derived_columns = (
            column.alias(name) for name, column in self._derived_columns().items()
        )
        task_rate = (
            self.table.notes.get("granted_per_minute", math.inf) / 60 / self._tasks
        )
        replies = run_inference(
            requests,
            self._template.prompt(),
            model,
            [*derived_columns, "copies"],
            task_rate,
            is_spread,
        )
        return replies.withColumn("run", lit(run_id))

    def _derived_columns(self) -> dict[str, Column]:
        """Return the columns derived from the request fields that are stored with each response."""
        return {"facts": row_hash(*self._fields), **guidance_columns(self.version)}
