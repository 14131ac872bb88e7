"""Strict parsers for numeric, date and timestamp strings. Invalid input returns null.

Spark's casts are too lenient for validation: they accept ``1.5d`` as a number and ``2026-03``
as a timestamp. Each parser therefore matches the full string against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

_INTEGER_PATTERN = r" *[+-]?\d+(?:\.0+)? *"
_DECIMAL_PATTERN = r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *"
DAY = r"(?!0000)\d{4}-\d\d-\d\d"
LOCAL_TIMESTAMP_PATTERN = DAY + r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
OFFSET_TIMESTAMP_PATTERN = LOCAL_TIMESTAMP_PATTERN + r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"
LARGE_OFFSET_TIMESTAMP_PATTERN = (
    LOCAL_TIMESTAMP_PATTERN + r"[+-](?:1[89]|2[0-3]):[0-5]\d"
)

_MICROS_PER_MINUTE = 60_000_000


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the whole string matches. Unlike ``$``, this doesn't ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer. `` 7 ``, ``+7`` and ``7.0`` give 7; ``3.5`` and ``1e3`` give null."""
    return when(
        is_full_match(text, _INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast("long"),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return when(
        is_full_match(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return when(is_full_match(text, DAY), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp. The time defaults to midnight and the offset to UTC."""
    return (
        when(is_full_match(text, OFFSET_TIMESTAMP_PATTERN), _try_cast_timestamp(text))
        .when(
            is_full_match(text, LOCAL_TIMESTAMP_PATTERN),
            _try_cast_timestamp(concat(text, lit("Z"))),
        )
        .when(
            is_full_match(text, DAY),
            _try_cast_timestamp(concat(text, lit("T00:00:00Z"))),
        )
        .when(
            is_full_match(text, LARGE_OFFSET_TIMESTAMP_PATTERN),
            _parse_large_offset_timestamp(text),
        )
    )


def _try_cast_timestamp(text_with_offset: Column) -> Column:
    return text_with_offset.try_cast("timestamp")


def _parse_large_offset_timestamp(text: Column) -> Column:
    """Apply the UTC offset manually, since Spark's cast rejects offsets beyond 18 hours."""
    local_timestamp = _try_cast_timestamp(regexp_replace(text, r".{6}\z", "Z"))
    offset_minutes = (
        substring(text, -6, 6).try_cast("interval hour to minute").cast("long")
    )
    return timestamp_micros(
        unix_micros(local_timestamp) - offset_minutes * _MICROS_PER_MINUTE
    )
