"""Transaction ingestion jobs: load delivered files, validate the feed, and upsert corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardsift.operators import deliveries, merges, validation
from cardsift.session import run_concurrently
from cardsift.sources import files
from cardsift.sources.delivered_files import read_delivered_files
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import TRANSACTION_SCHEMA
from cardsift.sources.scratch import materialize
from cardsift.sources.synthetic import assign_customers


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an acquirer's delivered CSV files into the typed table ``delivered_transactions``.

    A file is accepted only if its first line is the expected header. Lines that don't match the schema, and all lines
    of rejected files, are written to ``quarantined_lines`` with the rejection reason. Returns one row per valid line,
    including duplicates.
    """
    outputs = Outputs(spark, output_dir)
    parsed_lines = _read_parsed_lines(spark, data_dir)
    target_table = expr(
        "if(reason IS NULL, 'delivered_transactions', 'quarantined_lines')"
    )
    columns_by_table = {
        "delivered_transactions": deliveries.get_valid_lines(parsed_lines).columns,
        "quarantined_lines": deliveries.get_rejected_lines(parsed_lines).columns,
    }
    outputs.store_split("parsed_lines", parsed_lines, target_table, columns_by_table)
    return (
        outputs.table("delivered_transactions")
        .read()
        .select("file_name", *TRANSACTION_SCHEMA)
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and rejected lines by reason, per delivered file, so the acquirer knows what to resend.

    ``first_line_no`` points to an example of each validation result.
    """
    return deliveries.summarize_validation_by_file(_read_parsed_lines(spark, data_dir))


def upsert_transaction_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered files into ``corrected_transactions``, updating existing transactions and inserting new ones.

    The table is initialized from the deduplicated transactions. The most recently delivered line for each transaction
    takes precedence, so the merge is idempotent and independent of file order. ``merge_action`` is relative to each
    row's original version.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.keyed_table("corrected_transactions", "transaction_id")
    parsed_lines, _ = run_concurrently(
        spark,
        lambda: materialize(_read_parsed_lines(spark, data_dir)),
        lambda: table.create_once(
            lambda: merges.init_transaction_table(
                read_input(spark, data_dir, "card_transactions")
            )
        ),
    )
    run_concurrently(
        spark,
        lambda: table.upsert(
            merges.build_correction_upserts(
                table.read(), deliveries.get_valid_lines(parsed_lines)
            )
        ),
        lambda: outputs.table("quarantined_lines").replace(
            deliveries.get_rejected_lines(parsed_lines)
        ),
    )
    return table.read().select(*TRANSACTION_SCHEMA, "merge_action")


def validate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing values, out-of-domain values, duplicates and missing profiles before scoring or inference.

    Fails on missing columns or wrong types. Transactions with no problems other than duplication are deduplicated and
    written to ``clean_transactions``; the rest go to ``quarantined_transactions``. A summary is written to
    ``problem_counts.json``.
    """
    outputs = Outputs(spark, output_dir)
    transactions, profiles = run_concurrently(
        spark,
        lambda: read_input(spark, data_dir, "card_transactions", TRANSACTION_SCHEMA),
        lambda: read_input(spark, data_dir, "customer_profiles", ["customer_id"]),
    )
    checked = validation.check_transactions(transactions, profiles)
    target_table = expr("if(usable, 'clean_transactions', 'quarantined_transactions')")
    columns_by_table = {
        "clean_transactions": transactions.columns,
        "quarantined_transactions": checked.drop("usable").columns,
    }
    outputs.store_split("checked_transactions", checked, target_table, columns_by_table)
    problems = validation.explode_problems(outputs.table("checked_transactions").read())
    problem_counts = problems.groupBy("field", "problem").count().collect()
    outputs.report("problem_counts", [row.asDict() for row in sorted(problem_counts)])
    return problems


def assign_customer_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    customers: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Assign each transaction a deterministic customer ID, so that profiles can be tested on feeds without usable IDs.

    Writes a working copy of ``card_transactions`` with all other columns unchanged. The output directory can be used as
    a data directory, even for this same job: an interrupted overwrite leaves the previous copy intact.
    """
    transactions = assign_customers(
        read_input(spark, data_dir, "card_transactions"), customers, seed
    )
    return (
        Outputs(spark, output_dir)
        .store("card_transactions", transactions)
        .select("transaction_id", "customer_id")
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines from the ``deliveries`` directory if it exists, otherwise from the ``transaction_csv_lines`` table."""
    if files.is_folder(spark, f"{data_dir}/deliveries"):
        lines = read_delivered_files(spark, f"{data_dir}/deliveries")
    else:
        lines = read_input(spark, data_dir, "transaction_csv_lines")
    return deliveries.parse_lines(lines)
