"""Parse exchange-rate API responses stored as JSON strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    timestamp_seconds,
    when,
    zeroifnull,
)

from orderlake.functions.binding import let
from orderlake.functions.dates import utc_day, utc_text
from orderlake.functions.parsing import parse_decimal
from orderlake.operators.latest import latest_per_key

# Quotes are read as strings so that one malformed quote cannot invalidate the others. The base is
# read as a variant because a string column would also accept a number or an object.
_ENVELOPE_SCHEMA = """
    answers array<struct<base: variant, timestamp: bigint, rates: map<string, string>>>,
    unreadable string
"""
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def flatten_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return one row per response and currency, with the quoted rate and its inverse.

    A response is dropped if it is not exactly one strict JSON object (a bare NaN is invalid), or
    if it has a field of the wrong type.
    The base defaults to USD and the timestamp to the epoch. A quote that is not a finite number
    keeps its row with a null rate. Duplicate currencies are resolved by keeping the last quote.
    """
    responses_df = payloads_df.select(
        "payload_id", "received_at", inline(_parse_response(col("body")))
    )
    epoch_seconds = zeroifnull("timestamp")
    is_valid_base = col("base").isNull() | schema_of_variant("base").isin(
        "STRING", "VOID"
    )
    quotes_df = responses_df.filter(
        is_valid_base & epoch_seconds.between(*_EPOCH_SECONDS_RANGE)
    ).select(
        "payload_id",
        coalesce(col("base").cast("string"), lit("USD")).alias("base_currency"),
        utc_day(timestamp_seconds(epoch_seconds)).alias("rate_date"),
        col("received_at").alias("fetched_at"),
        posexplode("rates").alias("position", "currency_code", "quote"),
    )
    rate = parse_decimal(col("quote"))
    return latest_per_key(
        quotes_df, ["payload_id", "currency_code"], ["position"]
    ).select(
        "payload_id",
        "currency_code",
        rate.alias("rate_to_usd"),
        when(rate > 0, 1 / rate).alias("inverse_rate"),
        "base_currency",
        "rate_date",
        "fetched_at",
    )


def extract_rate_quotes(payloads_df: DataFrame, invert: bool = False) -> DataFrame:
    """Return quote records for validation, with string dates and timestamps as in the raw table.

    Set ``invert`` for a service that quotes units per dollar rather than dollars per unit.
    """
    return flatten_payloads(payloads_df).select(
        "payload_id",
        "currency_code",
        col("inverse_rate" if invert else "rate_to_usd").alias("rate_to_usd"),
        "base_currency",
        col("rate_date").cast("string"),
        utc_text("fetched_at").alias("fetched_at"),
        col("fetched_at").alias("received_at"),
    )


def _parse_response(body: Column) -> Column:
    """Parse the body into a single-element array, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the body is wrapped
    in an array between two sentinels containing its hash, which the body cannot forge. They parse
    as the first and third elements only if the body is exactly one complete value.
    """
    digest = sha2(body, 256)
    sentinel = concat(lit('{"base": "'), digest, lit('"}'))
    envelope_json = concat(
        lit('{"answers": ['), concat_ws(",", sentinel, body, sentinel), lit("]}")
    )

    def unwrap_envelope(envelope: Column) -> Column:
        first, third = (
            get(envelope.answers, index)["base"].cast("string") for index in (0, 2)
        )
        is_valid = envelope.unreadable.isNull() & (first == digest) & (third == digest)
        return when(is_valid, F.slice(envelope.answers, 2, 1))

    return let(
        from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        unwrap_envelope,
    )
