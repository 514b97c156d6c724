"""Strict parsing of strings into typed values.

Spark's casts are lenient: they accept ``1e3`` as a decimal and ``2025`` as a date. Such values indicate a
broken feed, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"-?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Expected feed format for each SQL type.
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + r"(?:\.[0-9]+)?",
    "boolean": "true|false",
    "date": _DATE,
    "timestamp": _TIMESTAMP,
    "timestamp_ntz": _TIMESTAMP,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_value(text: Column, data_type: str) -> Column:
    """Parse a string as the given SQL type, returning null if it is malformed or out of range.

    A ``timestamp`` is parsed as UTC regardless of the session time zone.
    """
    if data_type == "string":
        return text
    cast_input = F.concat(text, F.lit("Z")) if data_type == "timestamp" else text
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[data_type.partition("(")[0]]),
        cast_input.try_cast(data_type),
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date, returning null if it is invalid."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(is_full_match(text, "(?!0000)[0-9]{8}"), iso_date.try_cast("date"))


def file_date(path: Column | str) -> Column:
    """Extract the date from a path's ``dt=`` partition directory, returning null if it is missing or invalid."""
    return parse_value(F.regexp_extract(path, r"(?:^|/)dt=([^/]*)/", 1), "date")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def tidy_email(email: Column | str) -> Column:
    """Normalize an email address for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(email))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)
