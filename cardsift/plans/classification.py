"""Jobs that classify transactions with a language model.

Every job takes the ``model`` to call and defaults to a stub from ``cardsift.inference.stand_ins``, which prevents
accidental API charges.

Responses are persisted incrementally, per model and prompt version. Duplicate rows share one call, and a rerun with the
same output directory sends only unanswered requests. A permanently failed request has a null label in the result but is
never stored as a prediction; it is listed in ``failed_requests_<version>`` and counted in ``calls_<version>.json``.
"""

import logging
import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from cardsift.functions.prompts import TEMPLATES
from cardsift.inference import stand_ins
from cardsift.inference.hosted import SETTINGS_PREFIX, get_configured_model
from cardsift.inference.replies import ReplyStore
from cardsift.inference.runs import run_per_version
from cardsift.inference.service import ModelService
from cardsift.operators import budget, classification
from cardsift.operators.classification import TOKEN_COLUMNS
from cardsift.operators.profiles import (
    MissingProfileError,
    attach_profiles,
    deduplicate_and_attach_profiles,
)
from cardsift.operators.rows import is_unique
from cardsift.operators.skew import use_all_cores
from cardsift.operators.usage import token_budget
from cardsift.session import run_concurrently
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import TRANSACTION_SCHEMA
from cardsift.sources.scratch import materialize

log = logging.getLogger(__name__)


def classify_model_only(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.TIER_STUB,
) -> DataFrame:
    """Version 1: classify every transaction row from its nine features, and record token usage.

    Overwrites the CSV table ``predictions_v1``.
    """
    return _classify(
        Outputs(spark, output_dir),
        "v1",
        model,
        read_input(spark, data_dir, "card_transactions"),
    )


def classify_with_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.SCORE_STUB,
) -> DataFrame:
    """Version 2: score every transaction row, then classify it with the score and risk factors in the prompt.

    Overwrites the CSV table ``predictions_v2``.
    """
    return _classify(
        Outputs(spark, output_dir),
        "v2",
        model,
        read_input(spark, data_dir, "card_transactions"),
    )


def classify_with_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.SCORE_STUB,
    strict: bool = False,
) -> DataFrame:
    """Version 3: classify every transaction row with the customer profile, score and risk factors in the prompt.

    Overwrites the CSV table ``predictions_v3``. Profiles are joined once, and a single write splits the rows into
    ``with_profile`` and ``without_profile`` and counts them for ``profile_counts.json``. With ``strict``, a row
    without a profile fails the job before any model call is made.
    """
    outputs = Outputs(spark, output_dir)
    transactions, profiles = read_inputs(
        spark, data_dir, "card_transactions", "customer_profiles"
    )
    repartitioned = use_all_cores(transactions, by=["transaction_id"])
    counters = Observation()
    profiled = attach_profiles(
        repartitioned, profiles, "keep", traffic=transactions
    ).observe(
        counters,
        expr("count_if(has_profile) AS with_profile"),
        expr("count_if(NOT has_profile) AS without_profile"),
    )
    split_columns = {
        "with_profile": profiled.columns,
        "without_profile": transactions.columns,
    }
    outputs.store_split(
        "profiled",
        profiled,
        expr("if(has_profile, 'with_profile', 'without_profile')"),
        split_columns,
    )
    outputs.report("profile_counts", counters.get)
    if strict and (missing_count := counters.get["without_profile"]):
        raise MissingProfileError(
            f"{missing_count} transactions have no profile; see {outputs.path('without_profile')}"
        )
    return _classify(
        outputs,
        "v3",
        model,
        outputs.table("with_profile").read(),
        counters.get["with_profile"],
    )


def resume_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.SCORE_STUB,
) -> DataFrame:
    """Resume an interrupted version 2 run, sending only transactions without a usable response in ``model_calls``.

    New responses are committed incrementally, so this job is itself resumable. Returns one row per distinct
    transaction; for ``reused`` responses, ``call_id`` identifies the logged call.
    """
    transactions, calls = read_inputs(
        spark, data_dir, "card_transactions", "model_calls"
    )
    deduplicated = transactions.select(*TRANSACTION_SCHEMA).distinct()
    joined = materialize(
        deduplicated.join(
            classification.get_latest_usable_replies(calls, "v2"),
            "transaction_id",
            "left",
        )
    )

    reply_store = ReplyStore(Outputs(spark, output_dir), "v2", model)
    pending = joined.filter("call_id IS NULL")
    result = reply_store.answer(
        pending, unique_ids=is_unique(pending, "transaction_id")
    )
    reply_store.record_failures(result)
    reused = joined.filter("call_id IS NOT NULL").select(
        "transaction_id", "classification", "call_id"
    )
    combined = reused.union(
        result.requests.selectExpr("transaction_id", "classification", "NULL")
    )
    return combined.selectExpr(
        "transaction_id", "classification", "call_id IS NOT NULL AS reused", "call_id"
    )


def infer_with_retries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.FLAKY_STUB,
) -> DataFrame:
    """Classify each distinct transaction with retries; a failed request affects only its own row.

    The ``model`` sets the maximum attempts and concurrency. Permanently failed requests are stored in
    ``failed_requests_v1``, and a rerun retries only those.
    """
    reply_store = ReplyStore(Outputs(spark, output_dir), "v1", model)
    result = reply_store.answer(read_input(spark, data_dir, "card_transactions"))
    reply_store.record_failures(result)
    return result.requests.selectExpr(
        "transaction_id",
        "classification",
        "attempts",
        "output_tokens",
        "error IS NOT NULL AS failed",
        "error AS error_message",
    )


def classify_under_throttling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.RATE_LIMITED_STUB,
) -> DataFrame:
    """Classify each distinct transaction with version 2, using a service whose rate limit is unknown or shared.

    Tasks back off until their calls succeed, and throttled calls do not count towards a request's retry limit.
    ``calls_v2.json`` reports ``throttled_calls`` and ``granted_per_minute``, which a rerun uses as its initial rate.
    """
    reply_store = ReplyStore(Outputs(spark, output_dir), "v2", model)
    result = reply_store.answer(read_input(spark, data_dir, "card_transactions"))
    reply_store.record_failures(result)
    return classification.to_predictions(result.requests, "v2")


def classify_within_budget(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService = stand_ins.SCORE_STUB,
    percent: float = 25,
    max_tokens: float = math.inf,
) -> DataFrame:
    """Classify every distinct transaction, sending only the most uncertain ones to version 2 within a token budget.

    The budget is ``percent`` of the cost of sending every transaction, capped at ``max_tokens``. Costs are estimates
    that assume one attempt per request, as in ``forecast_token_budget``. Unsent transactions and failed requests fall
    back to the score band; ``decided_by`` records the source of each label. Overwrites ``decisions`` and writes a
    summary to ``budget.json``. A rerun with a larger budget pays only for the additional transactions.
    """
    outputs = Outputs(spark, output_dir)
    cost_metrics = Observation()
    usage_metrics = Observation()
    requests = budget.estimate_request_costs(
        read_input(spark, data_dir, "card_transactions"), model.max_tokens
    )
    request_costs = materialize(
        requests.observe(cost_metrics, expr("zeroifnull(sum(cost)) AS tokens_for_all"))
    )
    token_limit = int(
        min(cost_metrics.get["tokens_for_all"] * percent // 100, max_tokens)
    )
    is_within_budget = budget.within_budget(
        request_costs, budget.PRIORITY_COLUMNS, "cost", token_limit
    )

    reply_store = ReplyStore(outputs, "v2", model)
    result = reply_store.answer(request_costs.filter(is_within_budget))
    reply_store.record_failures(result)
    decisions = budget.decisions(
        result.requests, request_costs.filter(~is_within_budget)
    ).observe(
        usage_metrics,
        expr("zeroifnull(sum(total_tokens)) AS tokens_used"),
        expr("count_if(decided_by = 'model') AS by_model"),
        expr("count_if(decided_by != 'model') AS by_rules"),
    )
    stored = outputs.store("decisions", decisions)
    outputs.report(
        "budget",
        {**cost_metrics.get, "tokens_allowed": token_limit, **usage_metrics.get},
    )
    return stored


def classify_with_hosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService | None = None,
) -> DataFrame:
    """Classify each distinct transaction in all three versions with a hosted model, respecting its rate limits.

    Uses ``model`` if given, otherwise the one configured by ``spark.cardsift.model.*``. Falls back to stubs if neither
    is set; the ``model`` column records which was used.
    """
    hosted_model = model or get_configured_model(spark)
    if hosted_model is None:
        log.warning(
            "%surl is not set: rehearsing with stand-ins, no hosted model is called",
            SETTINGS_PREFIX,
        )
    outputs = Outputs(spark, output_dir)
    profiled = _load_distinct_with_profiles(spark, data_dir)
    unique_ids = is_unique(profiled, "transaction_id")

    def classify_version(version: str, service: ModelService) -> DataFrame:
        reply_store = ReplyStore(outputs, version, service)
        result = reply_store.answer(
            TEMPLATES[version].eligible(profiled), unique_ids=unique_ids
        )
        reply_store.record_failures(result)
        model_columns = lit(version).alias("model_version"), lit(service.name).alias(
            "model"
        )
        return result.requests.select(
            "transaction_id",
            *model_columns,
            "classification",
            *TOKEN_COLUMNS,
            "attempts",
            "error",
        )

    return reduce(
        DataFrame.unionByName,
        run_per_version(spark, hosted_model, classify_version).values(),
    )


def render_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gzip_from: float = 250_000,
) -> DataFrame:
    """Render each distinct transaction's prompt in all three versions, for a provider's batch inference.

    Writes requests to ``requests/<version>`` as JSON Lines. Version 3 requires a profile. Requests are highly
    repetitive, so files are gzipped (``*.json.gz``) when there are at least ``gzip_from`` transactions: 0 always
    compresses, and infinity never does.
    """
    outputs = Outputs(spark, output_dir)
    profiled = _load_distinct_with_profiles(spark, data_dir)
    json_table = partial(
        outputs.table,
        file_format="json",
        compression="gzip" if profiled.count() >= gzip_from else None,
    )
    prompts = {
        version: classification.build_version_prompts(profiled, version)
        for version in TEMPLATES
    }
    export_tasks = [
        partial(
            json_table(f"requests/{version}").replace,
            classification.build_batch_requests(df),
        )
        for version, df in prompts.items()
    ]
    run_concurrently(spark, *export_tasks)
    return reduce(DataFrame.unionByName, prompts.values())


def forecast_token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's calls and tokens for classifying every distinct transaction, without calling a model."""
    return token_budget(
        deduplicate_and_attach_profiles(
            *read_inputs(spark, data_dir, "card_transactions", "customer_profiles")
        )
    )


def _classify(
    outputs: Outputs,
    version: str,
    model: ModelService,
    transactions: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    reply_store = ReplyStore(outputs, version, model)
    table = outputs.table(f"predictions_{version}", "csv")
    result = reply_store.answer(transactions, row_count)
    all_rows = result.rows()
    *_, predictions = run_concurrently(
        outputs.spark,
        lambda: table.replace(
            classification.to_predictions(all_rows.filter("error IS NULL"), version)
        ),
        lambda: reply_store.record_failures(result),
        lambda: classification.to_predictions(all_rows, version),
    )
    return predictions


def _load_distinct_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        deduplicate_and_attach_profiles(
            *read_inputs(spark, data_dir, "card_transactions", "customer_profiles")
        )
    )
