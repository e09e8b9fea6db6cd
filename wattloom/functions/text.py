"""Strict parsers for the publisher's text formats. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    try_make_timestamp_ntz,
    when,
)

# Spark's built-in cast would also accept "NaN", "Infinity", "1d" and hexadecimal numbers.
DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"
# API hour format, e.g. 2026-03-14T06.
API_HOUR_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d\z"
# Bulk file timestamp format (month first), e.g. 03/16/2026 2:00:00 PM.
TWELVE_HOUR_TIME_PATTERN = (
    r"^\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AP]M\z"
)
# A comma followed by a CSV field. Possessive quantifiers prevent backtracking, so a line is parsed in one pass.
CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def api_hour(text: Column) -> Column:
    """Parse an hour in the API format, returning null for invalid dates or times."""
    return when(
        text.rlike(API_HOUR_PATTERN),
        concat(text, lit(":00:00")).try_cast("timestamp_ntz"),
    )


def bulk_hour(text: Column) -> Column:
    """Parse a bulk file timestamp and truncate it to the hour, returning null for invalid dates or times."""
    parts = split(text, "[/ :]")
    month, day, year, hour_12 = (
        get(parts, index).try_cast("int") for index in range(4)
    )
    hour_24 = hour_12 % 12 + when(text.endswith("PM"), 12).otherwise(0)
    return when(
        text.rlike(TWELVE_HOUR_TIME_PATTERN),
        try_make_timestamp_ntz(year, month, day, hour_24, lit(0), lit(0)),
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array with any number of fields, preserving quotes.

    Unlike `from_csv`, this needs no schema and distinguishes missing fields from empty ones.
    """
    return regexp_extract_all(concat(lit(","), line), lit(CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    return when(
        field.startswith('"'), regexp_replace(field, '^"|"("?)', "$1")
    ).otherwise(field)


def normalize_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))
