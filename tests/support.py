"""Test helpers for writing input tables, comparing results, simulating job failures and recording model calls."""

import dataclasses
import json
import math
import os
import time
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cardsift.inference.service import ModelService
from cardsift.operators.skew import HOT_KEY_SETTING
from cardsift.sources import files
from cardsift.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

# Force small tables through the large-data code paths: no broadcast joins, mostly hot keys and small Arrow batches.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    HOT_KEY_SETTING: "12",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_table(
    data_dir: Path, name: str, rows: Sequence[dict], part: int | None = None
) -> None:
    """Write an input table, or one of its part files, as Parquet. Columns omitted from a row are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    path = (
        data_dir / f"{name}.parquet"
        if part is None
        else data_dir / f"{name}.parquet" / f"part-{part:03d}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    if part is not None:
        # Streaming file sources process files in modification time order.
        os.utime(path, (1_700_000_000 + part, 1_700_000_000 + part))


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables and return the data directory. Tables that are not supplied are empty."""
    for name in INPUT_SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def payment(transaction_id: int, **fields: object) -> dict:
    """Build a transaction from defaults that trigger no rules, overridden by the given fields."""
    timestamp = fields.get("ts", datetime(2025, 1, 15, 12))
    return {
        "transaction_id": transaction_id,
        "amount": 100.0,
        "merchant_risk": "LOW",
        "merchant_category": "FOOD",
        "velocity_24h": 1,
        "merchant_country": "BR",
        "ip_country": "BR",
        "device_changed": False,
        "card_present": True,
        "customer_age_days": 400,
        "customer_id": 1,
        "merchant_id": 1,
        "ts": timestamp,
        "received_at": timestamp,
        **fields,
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(*values) for values in zip(got, wanted, strict=True)
        ), f"{got!r} != {wanted!r}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(df.collect(), expected.fetchall())


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, raising the metadata length limit so that scan filters are not truncated."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def actions(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every write, count or collect action run in this context."""
    plans, df_class = [], type(spark.range(0))

    def patch_action(cls: type, name: str):
        original = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    self.groupBy().count()
                    if name == "count"
                    else self if cls is df_class else self._df
                )
            )
            return original(self, *args, **kwargs)

        return mock.patch.object(cls, name, wrapper)

    with ExitStack() as patches:
        for cls, method_names in {
            DataFrameWriter: "save parquet",
            df_class: "collect count isEmpty toArrow",
        }.items():
            for name in method_names.split():
                patches.enter_context(patch_action(cls, name))
        yield plans


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_commit(table: str, commit: int) -> Iterator[None]:
    """Kill the job between writing rows and making the given table commit. Fail if that commit is never reached."""
    write_json = files.write_json

    def write_json_or_fail(
        spark: SparkSession, path: str, value: object, *, replace: bool
    ) -> None:
        if path.endswith(f"/{table}/_commits/{commit:08d}.json"):
            raise SimulatedJobKill(path)
        write_json(spark, path, value, replace=replace)

    with mock.patch.object(files, "write_json", write_json_or_fail), pytest.raises(
        Exception, match=f"{commit:08d}.json"
    ):
        yield


class CallLog:
    """Records every request made by a wrapped model's clients, across all workers."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir / "calls"
        self.folder.mkdir()

    def watch(
        self, model: ModelService, seconds_per_call: float = 0, **overrides: object
    ) -> ModelService:
        """Return a copy of the model whose clients log each call, with any attribute overrides applied."""
        log_dir, connect = self.folder, model.connect

        def connect_and_record():
            client = connect()
            log_path = log_dir / uuid.uuid4().hex

            def call(request):
                start_time = time.time()
                time.sleep(seconds_per_call)
                with log_path.open("a") as log_file:
                    entry = {
                        "id": request.request_id,
                        "body": request.body(),
                        "start": start_time,
                        "end": time.time(),
                    }
                    print(json.dumps(entry), file=log_file)
                return client(request)

            return call

        return dataclasses.replace(model, connect=connect_and_record, **overrides)

    def calls(self) -> list[dict]:
        """Return all calls recorded so far."""
        return [
            json.loads(line)
            for log_path in self.folder.iterdir()
            for line in log_path.read_text().splitlines()
        ]

    def times_sent(self) -> Counter:
        """Count the calls for each transaction ID."""
        return Counter(call["id"] for call in self.calls())
