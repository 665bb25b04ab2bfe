"""Jobs that prepare predictions for evaluation, from a new classification run or from an external tool's files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardsift.functions.prompts import TEMPLATES
from cardsift.inference.replies import ReplyStore
from cardsift.inference.runs import run_per_version
from cardsift.inference.service import ModelService
from cardsift.inference.stand_ins import STUB_MODEL_NAME
from cardsift.operators import prediction_log
from cardsift.operators.classification import TOKEN_COLUMNS
from cardsift.operators.evaluation import with_truth
from cardsift.operators.profiles import deduplicate_and_attach_profiles
from cardsift.operators.rows import is_unique, create_small_df
from cardsift.sources.inputs import INPUTS_FROM, find_input, read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.readers import read_csv
from cardsift.sources.schemas import (
    INPUT_SCHEMAS,
    PREDICTION_FILE_SCHEMAS,
    TRUTH_FILE_SCHEMA,
    to_ddl,
)
from cardsift.sources.scratch import materialize


def record_classification_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelService | None = None,
) -> DataFrame:
    """Classify deduplicated transactions with all three versions and append the results to the prediction log.

    The ``recorded_predictions`` log is initialized from the one in the data directory, if present. The output directory
    can then be used as the data directory of any evaluation job. Each new row records its model and prompt version.
    Failed requests are written to ``failed_requests_<version>`` instead; a rerun retries only those and appends no
    duplicates. Uses stub clients if no ``model`` is given.

    Returns the latest prediction per version and transaction, with a ``fresh`` flag for the current model and prompts,
    the number of ``runs``, and the ``outcome`` if a ground truth label exists.
    """
    outputs = Outputs(spark, output_dir)
    inputs = read_inputs(spark, data_dir, "card_transactions", "customer_profiles")
    enriched_transactions = materialize(deduplicate_and_attach_profiles(*inputs))
    has_unique_ids = is_unique(enriched_transactions, "transaction_id")

    def classify(version: str, service: ModelService) -> DataFrame:
        reply_store = ReplyStore(outputs, version, service)
        result = reply_store.answer(
            TEMPLATES[version].eligible(enriched_transactions),
            unique_ids=has_unique_ids,
        )
        reply_store.record_failures(result)
        return prediction_log.build_log_entries(
            result.requests.filter("error IS NULL"), version, service.name
        )

    entries = reduce(
        DataFrame.unionByName, run_per_version(spark, model, classify).values()
    )
    log_table = outputs.table("recorded_predictions")
    existing_entries = log_table.create_once(
        lambda: prediction_log.with_provenance(
            _read_input_or_empty(spark, data_dir, "recorded_predictions")
        )
    )
    log_table.append(prediction_log.unrecorded(entries, existing_entries))
    outputs.save(INPUTS_FROM, str(data_dir))

    is_fresh = col("model") == (model.name if model else STUB_MODEL_NAME)
    is_fresh &= col("prompt_version").isin(
        [template.version for template in TEMPLATES.values()]
    )
    output_columns = [
        "model_version",
        "transaction_id",
        "prediction_id",
        "classification",
        "score",
        "risk_factors",
    ]
    latest_runs = prediction_log.get_latest_runs(
        log_table.read().select(
            *output_columns, is_fresh.eqNullSafe(True).alias("fresh")
        )
    )
    evaluated = with_truth(
        latest_runs,
        _read_input_or_empty(spark, data_dir, "ground_truth"),
        may_have_hot_ids=False,
    )
    return evaluated.select(*output_columns, "fresh", "runs", "outcome")


def evaluate_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    truth: str = "ground_truth",
    v1: str = "v1",
    v2: str = "v2",
    v3: str = "v3",
) -> DataFrame:
    """Load prediction and ground truth CSV files from an external tool and compute the outcome of each prediction.

    ``truth``, ``v1``, ``v2`` and ``v3`` name files or directories under ``data_dir``. Each version must have the
    columns that its ``classify_*`` job writes; any other header fails the job. Overwrites the typed table
    ``imported_predictions`` with the records of all versions, including reruns and duplicates. Predictions without a
    ground truth record have no outcome.
    """
    columns = [
        "model_version",
        "transaction_id",
        "classification",
        "score",
        "risk_factors",
        *TOKEN_COLUMNS,
    ]
    version_dfs = [
        read_csv(spark, f"{data_dir}/{relative_path}", PREDICTION_FILE_SCHEMAS[version])
        .withColumnsRenamed({"risk_score": "score", "behavioral_score": "score"})
        .withColumn("model_version", lit(version))
        for version, relative_path in {"v1": v1, "v2": v2, "v3": v3}.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), version_dfs
    )
    predictions = Outputs(spark, output_dir).store(
        "imported_predictions", combined.select(columns)
    )
    evaluated = with_truth(
        predictions, read_csv(spark, f"{data_dir}/{truth}", TRUTH_FILE_SCHEMA)
    )
    return evaluated.select(*columns, "true_label", "outcome")


def _read_input_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame with its schema if the table does not exist."""
    input_path = find_input(spark, data_dir, name)
    return (
        read_input(spark, data_dir, name)
        if input_path
        else create_small_df(spark, [], to_ddl(INPUT_SCHEMAS[name]))
    )
