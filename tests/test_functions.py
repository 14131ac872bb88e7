"""Tests for column expressions: strict parsing, whitespace trimming and date arithmetic."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from orderlake.functions.dates import (
    date_key,
    utc_day,
    utc_text,
    week_of_year,
    week_start,
)
from orderlake.functions.money import to_cents
from orderlake.functions.parsing import (
    parse_day,
    parse_decimal,
    parse_instant,
    parse_integer,
)
from orderlake.functions.text import clean_code, clean_email, strip
from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import DAY, DOUBLE, TIMESTAMP, STRING, schema
from tests.compare import records


def assert_column_results(spark, column_fn, expected: dict, data_type=STRING):
    input_df = create_small_dataframe(
        spark, zip(expected), schema(value=data_type)
    ).repartition(1)
    results = records(input_df.select("value", column_fn(col("value")).alias("result")))
    assert {row["value"]: row["result"] for row in results} == expected


def test_parses_integers(spark):
    valid = {"7": 7, " 7 ": 7, "+7": 7, "-7": -7, "7.00": 7, "0" * 30 + "7": 7}
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = ["3.5", "7.", "1e3", "", " ", "7\n", "\t7", "1 2", "٣", "0x7", "7L", None]
    assert_column_results(
        spark, parse_integer, valid | boundaries | dict.fromkeys(invalid)
    )


def test_parses_decimals(spark):
    valid = {
        "1.5": 1.5,
        " +1.5 ": 1.5,
        ".5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        "12,50",
        "1.5d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "$1",
        ".",
        "e3",
        "",
        None,
    ]
    assert_column_results(spark, parse_decimal, valid | dict.fromkeys(invalid))


def test_parses_dates(spark):
    invalid = [
        "2026-02-29",
        "2026-3-01",
        " 2026-03-01",
        "2026-03-01T00:00:00",
        "0000-01-01",
        "",
    ]
    assert_column_results(
        spark, parse_day, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )


def test_parses_timestamps(spark):
    def make_timestamp(*parts):
        return datetime(2026, 3, *parts, tzinfo=UTC)

    valid = {
        "2026-03-08": make_timestamp(8),
        "2026-03-08T02:30:00": make_timestamp(8, 2, 30),
        "2026-03-08 02:30:00Z": make_timestamp(8, 2, 30),
        "2026-03-08T02:30:00.25+05:30": make_timestamp(7, 21, 0, 0, 250_000),
        "2026-03-08T02:30:00.000001-00:30": make_timestamp(8, 3, 0, 0, 1),
        "2026-03-08T02:30:00+23:30": make_timestamp(7, 3),
        "2026-03-08T02:30:00-18:30": make_timestamp(8, 21),
    }
    invalid = [
        *(
            "2026-02-30",
            "2026-03",
            "08/03/2026",
            "yesterday",
            "now",
            "",
            " 2026-03-08",
            None,
        ),
        *(
            "2026-03-08Z",
            "2026-03-08T24:00:00",
            "2026-03-08T02:30:60",
            "2026-03-08T02:30",
        ),
        *(
            "2026-03-08T02:30:00.1234567",
            "2026-03-08T02:30:00+0530",
            "2026-03-08T02:30:00+24:00",
        ),
    ]
    assert_column_results(spark, parse_instant, valid | dict.fromkeys(invalid))


def test_strip_trims_only_unicode_whitespace(spark):
    expected = {
        "\t a b\u00a0\r\n": "a b",
        "\u3000\u2003": "",
        "\u200ba": "\u200ba",
        None: None,
    }
    assert_column_results(spark, strip, expected)


def test_normalizes_code_and_email_case(spark):
    assert_column_results(spark, clean_code, {" eur\t": "EUR", "ié": "IÉ", None: None})
    assert_column_results(
        spark, clean_email, {" Ilo@Shop.example ": "ilo@shop.example", "ÉL": "él"}
    )


def test_dates_and_timestamps_use_utc_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 5, 300, tzinfo=UTC),
        datetime(2026, 3, 31, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert_column_results(
        spark, utc_day, {ts: ts.date() for ts in timestamps}, TIMESTAMP
    )
    iso_strings = {ts: ts.isoformat(timespec="microseconds") for ts in timestamps}
    assert_column_results(spark, utc_text, iso_strings | {None: None}, TIMESTAMP)


def test_weeks_start_on_sunday(spark):
    sunday = date(2023, 1, 1)
    monday = date(2024, 1, 1)
    saturday = date(2023, 1, 7)
    assert_column_results(spark, week_of_year, {sunday: 1, saturday: 1, monday: 0}, DAY)
    assert_column_results(
        spark,
        week_start,
        {sunday: sunday, saturday: sunday, monday: date(2023, 12, 31)},
        DAY,
    )
    assert_column_results(spark, date_key, {saturday: 20230107}, DAY)


def test_half_cents_round_away_from_zero(spark):
    assert_column_results(
        spark, to_cents, {0.125: 0.13, -0.125: -0.13, 0.124: 0.12}, DOUBLE
    )
