"""Currency conversion to USD."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    max_by,
    sequence,
    struct,
)

from orderlake.functions.dates import days_between
from orderlake.functions.money import local_amount
from orderlake.operators.lookup import join_lookup

_RATE_KEY = ["_currency", "_day"]


def deduplicate_daily_rates(staged_rates: DataFrame) -> DataFrame:
    """Keep the latest rate per currency and day, so that rate lookups never fan out.

    Using an aggregate also tells the optimizer that the key is unique, which lets it eliminate the
    join from queries that use no USD amount.
    """
    latest_rate = max_by("rate_to_usd", struct("fetched_at", "rate_to_usd"))
    return staged_rates.groupBy("currency_code", "rate_date").agg(
        latest_rate.alias("rate_to_usd")
    )


def with_quoted_rate(
    df: DataFrame, staged_rates: DataFrame, currency: Column, day: Column
) -> DataFrame:
    """Add ``quoted_rate``: USD per unit of the currency on that exact day, or null if missing."""
    rates = deduplicate_daily_rates(staged_rates).toDF(*_RATE_KEY, "quoted_rate")
    keyed_df = df.withColumns({"_currency": currency, "_day": day})
    return join_lookup(keyed_df, rates, _RATE_KEY).drop(*_RATE_KEY)


def applied_rate() -> Column:
    """Return the quoted rate, or 1.0 if missing, which treats the amount as already in USD."""
    return coalesce("quoted_rate", lit(1.0))


def convert_to_usd(
    df: DataFrame,
    staged_rates: DataFrame,
    amount: Column,
    currency: Column,
    day: Column,
    name: str = "amount_usd",
) -> DataFrame:
    """Add a column with ``amount`` converted to USD at the daily rate, preserving the row count."""
    with_rates = with_quoted_rate(df, staged_rates, currency, day)
    return with_rates.withColumn(name, amount * applied_rate()).drop("quoted_rate")


def forward_fill_rates(staged_rates: DataFrame, end_date: date) -> DataFrame:
    """For each currency and ``day``, return the latest positive rate quoted on or before that day.

    Forward-filling turns an as-of join into an equi-join. Its cost depends only on the number of
    currencies and days, regardless of how many orders are joined afterwards.
    """
    valid_rates = staged_rates.filter(
        (col("rate_to_usd") > 0) & (col("rate_date") <= end_date)
    )
    next_rate_date = lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    return (
        deduplicate_daily_rates(valid_rates)
        .withColumn("last_day", coalesce(date_sub(next_rate_date, 1), lit(end_date)))
        .withColumn("day", explode(sequence("rate_date", "last_day")))
        .drop("last_day")
    )


def restate_stale_orders(
    facts: DataFrame, staged_rates: DataFrame, as_of: date
) -> DataFrame:
    """Restate orders that had no rate on their order date, using the last known rate as of that date.

    Returns the booked and restated amounts along with the age of the rate. Orders whose currency
    had never been quoted are kept, with a null restated amount.
    """
    stale_orders = facts.filter("rate_is_stale").drop("rate_to_usd")
    rates = forward_fill_rates(staged_rates, as_of).withColumnRenamed(
        "day", "order_date"
    )
    return join_lookup(stale_orders, rates, ["currency_code", "order_date"]).select(
        "order_id",
        "currency_code",
        "order_date",
        col("total_amount_usd").alias("booked_usd"),
        "rate_date",
        "rate_to_usd",
        days_between("rate_date", "order_date").alias("rate_age_days"),
        (local_amount() * col("rate_to_usd")).alias("restated_usd"),
    )
