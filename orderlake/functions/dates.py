"""Date and week expressions. Warehouse dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    format_string,
    isnotnull,
    month,
    pmod,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as a fixed-width ISO 8601 UTC string that sorts chronologically."""
    second_of_day = pmod(unix_seconds(instant), _SECONDS_PER_DAY)
    formatted = format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        utc_day(instant).cast("string"),
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        pmod(unix_micros(instant), 1_000_000),
    )
    return when(isnotnull(instant), formatted)


def date_key(day: Column | str) -> Column:
    """Convert a date to its ``yyyyMMdd`` integer key in the date dimension."""
    return year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("long")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return date_sub(day, dayofweek(day) - 1)


def week_of_year(day: Column | str) -> Column:
    """Return the Sunday-based week number. Dates before the year's first Sunday are in week 0."""
    return floor((dayofyear(day) + 7 - dayofweek(day)) / 7)
