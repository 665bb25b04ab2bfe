"""Tests for the input audit, using tables with injected data quality issues."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardsift.plans.input_audit import audit_inputs
from cardsift.plans.input_audit_sql import COLUMN_AUDIT
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import SchemaError
from tests.support import (
    assert_matches_sql,
    payment,
    collect_sorted_rows,
    write_table,
    write_tables,
)

COLUMNS_OF_EACH_TYPE = ["amount", "card_present", "ip_country", "ts", "velocity_24h"]


def write_table_without_columns(
    folder: Path, table: str, rows: list[dict], part: int, drop_columns: list[str]
) -> None:
    write_table(folder, table, rows, part)
    path = folder / f"{table}.parquet" / f"part-{part:03d}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(drop_columns), path)


def problems(report) -> dict:
    return {row[:2]: row[2:] for row in report.filter("problem IS NOT NULL").collect()}


def test_audit_distinguishes_missing_columns_from_null_values(spark, tmp_path):
    write_table(
        tmp_path,
        "card_transactions",
        [payment(1, amount=None, card_present=None)],
        part=0,
    )
    write_table_without_columns(
        tmp_path, "card_transactions", [payment(2), payment(3)], 1, COLUMNS_OF_EACH_TYPE
    )
    write_table_without_columns(
        tmp_path, "customer_accounts", [{"customer_id": 1}], 0, ["opened_on"]
    )
    (tmp_path / "ground_truth.csv").write_text("transaction_id,true_label\n1,FRAUD\n")

    null_counts = dict.fromkeys(COLUMNS_OF_EACH_TYPE, 2) | {
        "amount": 3,
        "card_present": 3,
    }
    assert problems(audit_inputs(spark, str(tmp_path), f"{tmp_path}/audit")) == {
        **{
            ("card_transactions", name): (3, nulls, 2, 0, "missing_column")
            for name, nulls in null_counts.items()
        },
        ("customer_accounts", "opened_on"): (1, 1, 1, 0, "missing_column"),
        ("ground_truth", "labeled_at"): (1, 1, 1, 0, "missing_column"),
    }
    files_df = Outputs(spark, f"{tmp_path}/audit").table("incomplete_files").read()
    assert {
        Path(row.file_path).name
        for row in files_df.filter("table_name = 'card_transactions'").collect()
    } == {"part-001.parquet"}


@pytest.mark.parametrize("faulty_part", [0, 1])
def test_required_column_must_exist_in_every_file_but_may_be_null(
    spark, tmp_path, faulty_part
):
    write_table(
        tmp_path,
        "card_transactions",
        [payment(1, ip_country=None)],
        part=1 - faulty_part,
    )
    write_table_without_columns(
        tmp_path, "card_transactions", [payment(2)], faulty_part, ["amount"]
    )
    assert (
        read_input(spark, str(tmp_path), "card_transactions", ["ip_country"]).count()
        == 2
    )
    with pytest.raises(SchemaError, match="amount should be double but is missing"):
        read_input(spark, str(tmp_path), "card_transactions", ["ip_country", "amount"])


def test_exact_duplicates_are_allowed_only_in_feeds_and_strict_audit_fails_after_writing_violations(
    spark, tmp_path
):
    label = {
        "transaction_id": 7,
        "true_label": "FRAUD",
        "labeled_at": datetime(2025, 2, 1),
    }
    invalid = [
        payment(2, merchant_country=None),
        payment(2, ip_country=None),
        payment(None),
        payment(None, amount=1.0),
    ]
    folder = write_tables(
        tmp_path,
        card_transactions=[payment(1)] * 5 + invalid,
        ground_truth=[label, label],
    )
    assert_matches_sql(audit_inputs(spark, folder), COLUMN_AUDIT, folder)

    expected_error = "card_transactions.transaction_id: missing_value; ground_truth.transaction_id: broken_key"
    with pytest.raises(SchemaError, match=expected_error):
        audit_inputs(spark, folder, f"{folder}/audit", strict=True)
    assert collect_sorted_rows(
        Outputs(spark, f"{folder}/audit").table("broken_keys").read()
    ) == [
        ("card_transactions", "transaction_id", 2, 2, True),
        ("ground_truth", "transaction_id", 7, 2, False),
    ]


def test_audit_raises_when_directory_has_no_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        audit_inputs(spark, str(tmp_path))
