"""Parsing of raw JSON model responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    expr,
    from_json,
    isnull,
    lit,
    replace,
    to_json,
    try_parse_json,
    upper,
    when,
)

CONTEXT_WINDOW_TOKENS = 200_000

# Unicode whitespace characters. Python's ``str.isspace`` also accepts four control codes, which are excluded here.
WHITESPACE_CHARS = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# JSON paths of the response text and token counts.
TEXT_PATH = "output.message.content[0].text"
TOKEN_PATHS = {
    "input_tokens": "usage.inputTokens",
    "output_tokens": "usage.outputTokens",
    "total_tokens": "usage.totalTokens",
}
_KNOWN_FIELDS_SCHEMA = """output: struct<message: struct<content: array<struct<text: variant>>>>, stopReason: variant,
                   usage: struct<inputTokens: variant, outputTokens: variant, totalTokens: variant>"""


def parse_wrapped_json(response: str) -> Column:
    """Wrap the response in a ``[response, checksum]`` JSON array and parse it as a variant.

    Spark's parsers stop after the first value and so accept trailing garbage. The checksum is the second element
    only if the entire response was a single JSON value, which ``extract_json_object`` verifies.
    """
    return expr(f"try_parse_json(concat('[', {response}, ',', hash({response}), ']'))")


def extract_json_object(wrapped: str, response: str) -> Column:
    """Extract the variant from ``parse_wrapped_json`` output; null unless the response is exactly one JSON object."""
    checksum_matches = expr(
        f"try_variant_get({wrapped}, '$[1]', 'int') = hash({response})"
    )
    parsed = when(checksum_matches, expr(f"try_variant_get({wrapped}, '$[0]')"))
    return when(
        col(response).rlike(r"^\s*[{]"),
        parsed.when(isnull(wrapped), _parse_with_duplicate_keys(response)),
    )


def _parse_with_duplicate_keys(response: str) -> Column:
    """Parse the known fields, keeping the last value of a duplicate key. JSON allows duplicates; variants don't."""
    wrapped = expr(
        f"""concat('{{"reply":', {response}, ',"checksum":', hash({response}), '}}')"""
    )
    schema = f"reply struct<{_KNOWN_FIELDS_SCHEMA}>, checksum int, broken string"
    strict_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }
    parsed = from_json(wrapped, schema, strict_options)
    is_valid = parsed["broken"].isNull() & (parsed["checksum"] == F.hash(response))
    return when(is_valid, try_parse_json(to_json(parsed["reply"])))


def get_typed_field(variant: str, path: str, sql_type: str) -> Column:
    """Return the value at ``path`` if its type is exactly ``sql_type``, else null. No coercion, e.g. of "5" to 5."""
    actual_type = f"schema_of_variant(try_variant_get({variant}, '$.{path}'))"
    return expr(
        f"if({actual_type} = '{sql_type}', try_variant_get({variant}, '$.{path}', '{sql_type}'), NULL)"
    )


def normalize_label(text: str) -> Column:
    """Trim whitespace, then remove Markdown asterisks, then upper-case. Unknown labels pass through."""
    return upper(replace(btrim(text, lit(WHITESPACE_CHARS)), lit("*")))


def context_usage_pct(
    total_tokens: str, context_window: int = CONTEXT_WINDOW_TOKENS
) -> Column:
    """Return the percentage of the model's context window that a call used, rounded to six decimal places."""
    return expr(f"rint({total_tokens} / {context_window} * 100 * 1e6) / 1e6")
