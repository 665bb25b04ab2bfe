"""Ingest and score against customer memory: profiles from an upstream system that have no profile IDs or timestamps."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from cardsift.operators.profiles import MissingProfileError, resolve_profiles
from cardsift.operators.scoring import with_behavioral_score
from cardsift.operators.skew import lookup_join
from cardsift.session import run_concurrently
from cardsift.sources.inputs import INPUTS_FROM, read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.readers import read_table
from cardsift.sources.schemas import BEHAVIORAL_FEATURES, MEMORY_FILE_SCHEMA


def score_against_delivered_memory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv: str | None = None,
    parquet: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load upstream customer profiles and score each distinct transaction against them, with no fallback profile.

    ``csv`` and ``parquet`` are the input paths for each format; pass either or both. ``load_memory`` writes each to
    an output subdirectory named after its ``source``, which can then serve as the data directory of the profile
    scoring jobs. A transaction's ``status`` is "scored", "unknown" (customer is null or has no profile) or
    "ambiguous". The last two have a null score, and raise ``MissingProfileError`` if ``strict`` is set.
    """
    source_paths = {
        source: path
        for source, path in {"csv": csv, "parquet": parquet}.items()
        if path
    }
    if not source_paths:
        raise ValueError("Name the path of a delivery as csv or as parquet")
    root_outputs = Outputs(spark, output_dir)
    transactions = read_input(spark, data_dir, "card_transactions")
    deduplicated = transactions.select(
        "transaction_id", "customer_id", *BEHAVIORAL_FEATURES
    ).distinct()

    def score_against_source(source: str) -> DataFrame:
        outputs = Outputs(spark, root_outputs.path(source))
        profiles = load_memory(outputs, source_paths[source], source)
        outputs.save(INPUTS_FROM, str(data_dir))
        profiled = lookup_join(
            deduplicated, profiles, ["customer_id"], "transaction_id", transactions
        )
        return with_behavioral_score(profiled).selectExpr(
            f"'{source}' AS source",
            "transaction_id",
            "customer_id",
            "CASE ambiguous WHEN false THEN 'scored' WHEN true THEN 'ambiguous' ELSE 'unknown' END AS status",
            *(
                f"if(NOT ambiguous, {name}, NULL) AS {name}"
                for name in ("behavioral_score", "risk_factors")
            ),
        )

    scored = reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(score_against_source, source) for source in source_paths)
        ),
    )
    if strict and (row := scored.filter("status != 'scored'").first()):
        raise MissingProfileError(
            f"The customer of transaction {row.transaction_id} is {row.status} in {row.source}"
        )
    return scored


def load_memory(outputs: Outputs, path: str, file_format: str) -> DataFrame:
    """Write the usable profiles to ``customer_profiles``, and return one row per customer with an ``ambiguous`` flag.

    CSV input is deduplicated to each customer's last record, ordered by file name and then position. Parquet input is
    unordered, so a customer with conflicting rows is ambiguous, and all those rows go to ``quarantined_profiles``.
    Records without a customer ID are dropped. ``memory_counts.json`` reports the usable and ambiguous customer counts.
    If any file lacks one of the six required columns, the load fails and leaves the stored tables unchanged.
    """
    is_ordered = file_format == "csv"
    raw_profiles = read_table(
        outputs.spark,
        path,
        file_format,
        MEMORY_FILE_SCHEMA,
        MEMORY_FILE_SCHEMA,
        position="record_number",
    )
    counts = Observation()
    resolved = resolve_profiles(
        raw_profiles, ["record_number"] if is_ordered else []
    ).observe(
        counts,
        expr("count_if(NOT ambiguous) AS usable"),
        expr("count_if(ambiguous) AS ambiguous"),
    )
    split_columns = {
        "customer_profiles": list(MEMORY_FILE_SCHEMA),
        "ambiguous_customers": ["customer_id", "ambiguous"],
    }
    outputs.store_split(
        "memory",
        resolved,
        expr("if(ambiguous, 'ambiguous_customers', 'customer_profiles')"),
        split_columns,
    )

    quarantine = outputs.table("quarantined_profiles")
    records = raw_profiles.select(*MEMORY_FILE_SCHEMA)
    if counts.get["ambiguous"]:
        joined = lookup_join(
            records,
            outputs.table("ambiguous_customers").read(),
            ["customer_id"],
            "avg_amount",
        )
        quarantine.replace(joined.filter("ambiguous").drop("ambiguous"))
    else:
        quarantine.adopt([], records.schema)
    outputs.report("memory_counts", counts.get)
    return outputs.table("memory").read().select(*MEMORY_FILE_SCHEMA, "ambiguous")
