"""The order fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderlake.functions.dates import date_key, utc_day
from orderlake.functions.money import local_amount, order_revenue
from orderlake.models.currency import applied_rate, with_quoted_rate
from orderlake.schemas import FACT_ORDERS
from orderlake.settings import DEFAULT_CALENDAR, Calendar


def enrich_orders(staged_orders: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Truncate ``order_date`` to its UTC date and convert amounts to USD at that day's rate."""
    dated_orders = staged_orders.withColumn("order_date", utc_day("order_date"))
    return with_usd_amounts(dated_orders, staged_rates).drop(
        "cdc_operation", "updated_at"
    )


def with_usd_amounts(orders: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Set the exchange rate and USD amount columns. ``order_date`` must already be a date.

    Orders with no matching rate default to 1.0 and are flagged ``rate_is_stale``, so they are
    neither dropped nor silently treated as accurate.
    """
    orders_with_rates = with_quoted_rate(
        orders, staged_rates, col("currency_code"), col("order_date")
    )
    rate = applied_rate()
    return orders_with_rates.withColumns(
        {
            "rate_to_usd": rate,
            "unit_price_usd": col("unit_price_local") * rate,
            "total_amount_usd": local_amount() * rate,
            "rate_is_stale": col("quoted_rate").isNull(),
        }
    ).drop("quoted_rate")


def build_order_facts(
    staged_orders: DataFrame,
    staged_rates: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return one row per order, with USD amounts and a date key.

    The key is derived from the order date, which avoids a join with the date dimension.
    """
    in_calendar = col("order_date").between(calendar.first_day, calendar.last_day)
    return (
        enrich_orders(staged_orders, staged_rates)
        .withColumn("date_key", when(in_calendar, date_key("order_date")))
        .select(*FACT_ORDERS.names)
    )


def aggregate_customer_orders(facts: DataFrame) -> DataFrame:
    """Return order count, USD value and first/last order date per customer id, even unknown ids."""
    return facts.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        F.sum("total_amount_usd").alias("lifetime_value_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def aggregate_customer_spending(facts: DataFrame) -> DataFrame:
    """Return order count and revenue per customer id, as defined by the customer reports."""
    return facts.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum(order_revenue()).alias("revenue")
    )


def get_customer_keys_per_batch(raw_orders: DataFrame) -> DataFrame:
    """Return the distinct customer ids in each run's orders, so each is fetched once per run."""
    orders_with_customer = raw_orders.filter(col("customer_id").isNotNull())
    return orders_with_customer.select("pipeline_run_id", "customer_id").distinct()
