"""Tests that large CSV files are read in parallel when safe and that missing columns are never filled in."""

import csv
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from cardsift.plans import scoring
from cardsift.sources.quoted_lines import reassemble_records
from cardsift.sources.readers import (
    SPLIT_THRESHOLD_SETTING,
    REASSEMBLY_THRESHOLD_SETTING,
    read_csv,
    read_table,
    select_files_to_reassemble,
)
from cardsift.sources.schemas import SchemaError
from cardsift.streaming.transactions import stream_score_transactions
from tests.support import actions, payment, collect_sorted_rows, settings, write_tables

COLUMN_TYPES = {"id": "bigint", "text": "string"}
SMALL_SPLITS_CONF = {
    SPLIT_THRESHOLD_SETTING: "500",
    "spark.sql.files.maxPartitionBytes": "500",
}
STITCHING_CONF = SMALL_SPLITS_CONF | {REASSEMBLY_THRESHOLD_SETTING: "1000"}
SINGLE_LINE_VALUES = ["plain", "a,b", 'say "hi"', '"', '","', " é ", "\\", None]
MULTILINE_VALUES = [
    "a\nb",
    "\n",
    '"\n7,looks like a record\n"',
    'x\n\n"",\n',
    "a\r\nb",
    "longer than a block\n" * 60,
]


def write_csv(path, records, line_end="\n"):
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([COLUMN_TYPES, *records])


def test_large_csv_without_multiline_values_is_split_by_default(spark, tmp_path):
    write_csv(
        tmp_path / "large.csv",
        [(i, 'quoted, "text"' + "x" * 200) for i in range(60_000)],
    )
    partition_counts = (
        read_csv(spark, str(tmp_path), COLUMN_TYPES)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) >= 3
        and sum(count for _, count in partition_counts) == 60_000
    )


def test_only_multiline_files_are_read_unsplit_and_record_order_is_preserved(
    spark, tmp_path
):
    rng = random.Random(0)
    records = [(i, rng.choice(SINGLE_LINE_VALUES)) for i in range(1, 904)]
    records[450], records[750], records[901] = (
        (451, '"\n7,looks like a record\n"'),
        (751, "a\rb"),
        (902, "x\ny"),
    )
    for file_index, name in enumerate(
        ["a plain.csv", "b [feed].csv", "c%return.csv", "d small.csv"]
    ):
        write_csv(tmp_path / name, records[300 * file_index : 300 * file_index + 300])
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, str(tmp_path), COLUMN_TYPES).withColumn(
            "task", spark_partition_id()
        )
        is_split_df = df.groupBy(expr("(id - 1) DIV 300")).agg(
            count_distinct("task") > 1
        )
        assert collect_sorted_rows(is_split_df) == [
            (0, True),
            (1, False),
            (2, False),
            (3, False),
        ]
        numbered_rows = read_csv(
            spark, str(tmp_path), COLUMN_TYPES, position="place"
        ).collect()
    assert sorted(numbered_rows) == [(*record, record[0]) for record in records]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembled_multiline_csv_matches_unsplit_read(spark, tmp_path, line_end):
    rng = random.Random(1)
    records = [
        (i, rng.choice(SINGLE_LINE_VALUES * 3 + MULTILINE_VALUES))
        for i in range(1, 303)
    ]
    for file_index, name in enumerate(["a.csv", "b [feed].csv", "c small.csv"]):
        write_csv(
            tmp_path / name,
            records[150 * file_index : 150 * file_index + 150],
            line_end,
        )
    unsplit_rows = collect_sorted_rows(read_csv(spark, str(tmp_path), COLUMN_TYPES))
    with settings(spark, STITCHING_CONF), actions(spark) as plans:
        assert (
            collect_sorted_rows(read_csv(spark, str(tmp_path), COLUMN_TYPES))
            == unsplit_rows
        )
        numbered_df = read_csv(spark, str(tmp_path), COLUMN_TYPES, position="place")
        assert collect_sorted_rows(numbered_df) == [
            (*record, record[0]) for record in unsplit_rows
        ]
        reassembled_df, skipped_files = reassemble_records(
            spark.read.text(str(tmp_path), lineSep="\n"), COLUMN_TYPES
        )
    assert (
        "from_csv" in "".join(plans)
        and skipped_files == []
        and reassembled_df.count() == len(records)
    )
    assert reassembled_df.select("block").distinct().count() > 5


def test_unbalanced_quotes_fall_back_to_unsplit_read_and_invalid_csv_still_fails(
    spark, tmp_path
):
    lines = "".join(f'{i},"a\nb"\n' for i in range(200))
    for name, text in {
        "stray": 'id,text\n-1,5" disk\n',
        "header": "text,id\n",
        "value": "id,text\nmany,x\n",
    }.items():
        (tmp_path / name).write_text(text + lines)
    with settings(spark, STITCHING_CONF):
        rows = read_csv(spark, f"{tmp_path}/stray", COLUMN_TYPES).collect()
        assert sorted(rows) == [(-1, '5" disk'), *((i, "a\nb") for i in range(200))]
        for name, error_pattern in {"header": "header", "value": "MALFORMED"}.items():
            with pytest.raises(Exception, match=error_pattern):
                read_csv(spark, f"{tmp_path}/{name}", COLUMN_TYPES).collect()


@pytest.mark.parametrize(
    ("megabytes", "cores", "stitched"),
    [
        ([], 1_000, 0),
        ([100], 1_000, 0),
        ([50_000], 8, 0),
        ([50_000], 1_000, 1),
        ([2_000] * 500, 1_000, 0),
        ([50_000, 40_000, *[300] * 500], 1_000, 2),
    ],
)
def test_only_straggler_files_are_selected_for_reassembly(megabytes, cores, stitched):
    file_sizes = {f"{i}.csv": size << 20 for i, size in enumerate(megabytes)}
    assert select_files_to_reassemble(file_sizes, cores) == set(
        list(file_sizes)[:stitched]
    )


def test_split_read_validates_header_and_values(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv", [(record_id, "x") for record_id in [*range(300), "many"]]
    )
    with settings(spark, SMALL_SPLITS_CONF):
        with pytest.raises(Exception, match="MALFORMED"):
            read_csv(spark, str(tmp_path), COLUMN_TYPES).collect()
        with pytest.raises(Exception, match="header"):
            read_csv(spark, str(tmp_path), {"text": "string", "id": "string"}).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_missing_column_raises_if_required_and_is_omitted_otherwise(
    spark, tmp_path, file_format
):
    path = f"{tmp_path}/table"
    schema = COLUMN_TYPES | {"amount": "double"}
    spark.sql("SELECT 'a' AS text, 1L AS id, 'b' AS other").write.save(
        path, file_format, header=True
    )
    assert read_table(spark, path, file_format, schema, ["id"]).first().asDict() == {
        "id": 1,
        "text": "a",
    }
    with pytest.raises(SchemaError, match="amount should be double but is missing"):
        read_table(spark, path, file_format, schema, ["id", "amount"])


@pytest.mark.parametrize("job", [scoring.score_operational, stream_score_transactions])
def test_job_fails_only_when_missing_parquet_column_is_used(spark, tmp_path, job):
    input_dir = write_tables(tmp_path)
    full_table = pa.Table.from_pylist([payment(1, velocity_24h=9)])
    pq.write_table(
        full_table.drop_columns(["merchant_id", "ts"]),
        tmp_path / "card_transactions.parquet",
    )
    assert job(spark, input_dir).first().risk_score == 30
    pq.write_table(
        full_table.drop_columns("velocity_24h"), tmp_path / "card_transactions.parquet"
    )
    with pytest.raises(AnalysisException, match="velocity_24h"):
        job(spark, input_dir)
