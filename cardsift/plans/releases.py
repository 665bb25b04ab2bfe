"""Jobs that publish the evaluation tables to downstream consumers as CSV files with stable manifest paths."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, lit

from cardsift.functions.labels import ALERT_POLICIES, confusion_counts
from cardsift.operators import evaluation, merges
from cardsift.operators.rows import with_placeholder_rows
from cardsift.session import run_concurrently
from cardsift.sources.exports import publish, read_published
from cardsift.sources.inputs import read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import MANIFEST_NAME

RELEASED_TABLES = (
    "truth",
    "outcomes_v1",
    "outcomes_v2",
    "outcomes_v3",
    "comparison",
    "confusion",
)


def republish_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all evaluation tables, republish them after applying the label reviews, and count the changed rows.

    Each table's ``location`` is its manifest path, relative to the output directory. The manifest lists only the files
    of the latest completed release. Counts come from reading both releases as a consumer would, including duplicates.
    """
    destination = Outputs(spark, output_dir).folder
    truth, reviews, predictions = read_inputs(
        spark, data_dir, "ground_truth", "label_reviews", "recorded_predictions"
    )
    old_release, reviewed_truth = run_concurrently(
        spark,
        lambda: publish_release(truth, predictions, destination),
        lambda: materialize(merges.reviewed_truth(truth, reviews)),
    )
    new_release = publish_release(reviewed_truth, predictions, destination)

    tagged_records = old_release.selectExpr("*", "1 AS old", "0 AS new").union(
        new_release.selectExpr("*", "0", "1")
    )
    record_counts = tagged_records.groupBy("table_name", "record").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    count_exprs = {
        "before": "old",
        "after": "new",
        "added": "new - old",
        "removed": "old - new",
    }
    return (
        with_placeholder_rows(record_counts, table_name=RELEASED_TABLES)
        .groupBy(
            "table_name",
            concat("table_name", lit(f"/{MANIFEST_NAME}")).alias("location"),
        )
        .agg(
            *(
                F.expr(f"sum(greatest({expr}, 0)) AS rows_{name}")
                for name, expr in count_exprs.items()
            )
        )
    )


def publish_release(
    truth: DataFrame, predictions: DataFrame, destination: str
) -> DataFrame:
    """Publish ``RELEASED_TABLES``, read them back via their manifests, and return each ``record`` as a string array."""
    spark = truth.sparkSession
    predictions_with_truth = materialize(
        evaluation.with_truth(predictions.select(*evaluation.EVALUATION_COLUMNS), truth)
    )
    outcomes = evaluation.select_outcome_rows(predictions_with_truth)
    actual, predicted = (
        ALERT_POLICIES["not_legit"].format(label=label)
        for label in ("true_label", "classification")
    )
    counts = predictions_with_truth.groupBy("model_version").agg(
        *confusion_counts(actual, predicted, weight="int(has_truth)")
    )
    tables = {
        "truth": truth.select("transaction_id", "true_label"),
        **{
            f"outcomes_{version}": outcomes.filter(col("model_version") == version)
            for version in evaluation.VERSIONS
        },
        "comparison": evaluation.side_by_side(
            truth, evaluation.split_by_version(predictions)
        ),
        "confusion": evaluation.unpivot_confusion_counts(counts),
    }

    def publish_and_read(name: str) -> DataFrame:
        records = read_published(spark, publish(tables[name], f"{destination}/{name}"))
        return records.select(lit(name).alias("table_name"), array("*").alias("record"))

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(publish_and_read, name) for name in RELEASED_TABLES)
        ),
    )
