"""Fixtures for the corpus tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.readwriter import DataFrameWriter

from cardsift.llm.frames import BROADCAST_BYTES_SETTING
from tests.support import LARGE_DATA_CONF, settings


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts and force the test to use the code paths for very large corpora."""
    with settings(spark, {**LARGE_DATA_CONF, BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture
def jvm_only(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Fail the test if the physical plan of any Parquet write or collect uses a Python worker or a cross join."""
    plans = []

    def capture_plans(cls: type, method_name: str, get_df) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    capture_plans(type(spark.range(0)), "collect", lambda df: df)
    yield
    assert plans and not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )
