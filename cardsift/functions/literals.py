"""Helpers for embedding Python values as literals in a Spark plan."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when
from pyspark.sql.types import ArrayType, StructType

_SAFE_LITERAL_PATTERN = re.compile(r"[\w .,:|/\n-]*")


def sql_text(value: str) -> str:
    """Build a SQL string literal, hex-encoding text with quotes, backslashes or other symbols to prevent injection."""
    return (
        f"'{value}'"
        if _SAFE_LITERAL_PATTERN.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def sql_double(value: float) -> str:
    """Build a SQL double literal. Spark would parse a bare ``1.5`` as a decimal."""
    return f"double('{float(value)!r}')"


def literal_array(records: Iterable[Sequence], schema_ddl: str) -> Column:
    """Convert tuples to a constant array of structs with the schema ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    records_json = json.dumps(
        [dict(zip(schema.names, record, strict=True)) for record in records]
    )
    return from_json(lit(records_json), ArrayType(schema))


def bisect_right_column(
    value: Column, sorted_records: Sequence[Sequence], schema_ddl: str
) -> Column:
    """Count the ``sorted_records`` that are less than or equal to the struct ``value``, using binary search."""
    if not sorted_records:
        return lit(0)
    bounds = literal_array(sorted_records, schema_ddl)
    steps = lit([1 << bit for bit in reversed(range(len(sorted_records).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(bounds, index + step - 1) <= target, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    # Bind the value to a lambda variable so it is evaluated once rather than at every step.
    return transform(array(value), binary_search)[0]
