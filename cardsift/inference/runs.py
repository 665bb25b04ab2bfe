"""Run the classifier versions over a set of transactions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardsift.functions.prompts import TEMPLATES
from cardsift.inference import stand_ins
from cardsift.inference.replies import ReplyStore
from cardsift.inference.service import ModelService
from cardsift.operators.classification import to_predictions
from cardsift.session import run_concurrently
from cardsift.sources.outputs import Outputs
from cardsift.sources.tables import Table


def run_per_version(
    spark: SparkSession,
    model: ModelService | None,
    action: Callable[[str, ModelService], object],
) -> dict:
    """Run ``action`` for each version, using the version's stub if ``model`` is None, and return results by version.

    If the model has a rate or concurrency limit, the versions run sequentially so that each can use the full quota.
    """
    actions = [
        partial(action, version, model or stand_ins.STUBS_BY_VERSION[version])
        for version in TEMPLATES
    ]
    results = (
        [run() for run in actions]
        if model and model.is_limited
        else run_concurrently(spark, *actions)
    )
    return dict(zip(TEMPLATES, results, strict=True))


def stored_predictions(
    outputs: Outputs,
    profiled: DataFrame,
    version: str,
    model: ModelService,
    unique_ids: bool = False,
) -> Table:
    """Build or reuse the ``predictions_<version>`` table. The input must not change between runs.

    An existing table is rebuilt only if it came from a different model or prompt, or if some of its requests failed.
    See ``ReplyStore.answer`` for ``unique_ids``.
    """
    reply_store = ReplyStore(outputs, version, model)
    table = outputs.table(f"predictions_{version}")
    if (
        table.notes.get("origin") != reply_store.origin
        or table.notes["failed_requests"]
    ):
        result = reply_store.answer(
            TEMPLATES[version].eligible(profiled), unique_ids=unique_ids
        )
        reply_store.record_failures(result)
        succeeded_df = result.requests.filter("error IS NULL")
        table.replace(
            to_predictions(succeeded_df, version),
            origin=reply_store.origin,
            failed_requests=result.failures,
        )
    return table
