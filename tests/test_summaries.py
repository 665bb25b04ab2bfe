"""Tests for collecting small summary tables to the driver."""

import pytest

from cardsift.operators.rows import (
    DEFAULT_SUMMARY_ROWS,
    SUMMARY_ROWS_SETTING,
    collect_summary,
)
from tests.support import settings


def test_collect_summary_enforces_configurable_row_limit_without_truncating(spark):
    row_count = DEFAULT_SUMMARY_ROWS + 1
    with pytest.raises(ValueError, match=SUMMARY_ROWS_SETTING):
        collect_summary(spark.range(row_count), "rules")
    with settings(spark, {SUMMARY_ROWS_SETTING: str(row_count)}):
        assert len(collect_summary(spark.range(row_count), "rules")) == row_count
