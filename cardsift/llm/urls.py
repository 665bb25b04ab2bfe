"""Column expressions for parsing and canonicalizing URLs. They never fail on malformed input."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that track the traffic source and do not identify the page.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or an empty string."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or an empty string."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host. The scheme is optional, as lists often omit it.

    Removes the scheme, user info, default port, ``www.``, index file, duplicate and trailing slashes, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    trimmed = trim(url)
    absolute_url = when(trimmed.rlike("^[^/?#]*://"), trimmed).otherwise(
        concat(lit("://"), trimmed)
    )
    host = regexp_replace(
        extract_host(absolute_url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", ""
    )
    path = regexp_replace(
        extract_path(absolute_url), r"/+(?=/)|/(index\.(html?|php))?$", ""
    )
    parameters = F.filter(
        split(_extract_url_part(absolute_url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = concat(lit("?"), nullif(array_join(sort_array(parameters), "&"), lit("")))
    return concat(nullif(host, lit("")), path, coalesce(query, lit("")))


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))
