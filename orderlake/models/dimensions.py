"""The five dimension tables. Each has one row per key and is fully rebuilt on every refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    pmod,
    quarter,
    sequence,
    xxhash64,
    year,
    zeroifnull,
)

from orderlake.functions.dates import date_key, days_between, week_of_year
from orderlake.models.facts import aggregate_customer_orders
from orderlake.models.staging import (
    PRODUCT_TEXT_COLUMNS,
    coalesce_product_columns,
    get_product_descriptions,
)
from orderlake.operators.latest import latest_per_key
from orderlake.schemas import RAW_TABLES
from orderlake.settings import DEFAULT_CALENDAR, Calendar

# Placeholder store locations (city, region, country) until store master data is available.
STORE_LOCATIONS = (
    ("New York", "North America", "US"),
    ("London", "Europe", "GB"),
    ("Tokyo", "Asia Pacific", "JP"),
    ("São Paulo", "Latin America", "BR"),
    ("Sydney", "Asia Pacific", "AU"),
)


def build_customer_dimension(
    staged_customers: DataFrame, facts: DataFrame, as_of: date
) -> DataFrame:
    """Return each customer's latest attributes with their order count, lifetime value and recency.

    Orders are aggregated before the join, so even a customer with a third of them causes no skew.
    """
    return staged_customers.join(
        aggregate_customer_orders(facts), "customer_id", "left"
    ).withColumns(
        {
            "total_orders": zeroifnull("total_orders"),
            "lifetime_value_usd": zeroifnull("lifetime_value_usd"),
            "days_since_last_order": days_between("last_order_date", lit(as_of)),
        }
    )


def build_product_dimension(raw_orders: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Return each product's latest supplier catalog record, filling missing values from orders.

    The fallback is the most recently used order description, preferring those with a product name.
    """
    catalog_products = latest_per_key(
        raw_catalog.filter(col("product_id").isNotNull()),
        ["product_id"],
        ["source_file", *RAW_TABLES["raw_supplier_catalog"].names],
    )
    order_products = latest_per_key(
        get_product_descriptions(raw_orders),
        ["product_id"],
        [col("product_name").isNotNull(), "last_used", *PRODUCT_TEXT_COLUMNS],
    )
    return coalesce_product_columns(
        catalog_products.alias("catalog").join(
            order_products.alias("orders"), "product_id", "full_outer"
        )
    )


def build_date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return one row per calendar day. Weeks start on Sunday, which is weekday 1."""
    date_range = sequence(lit(calendar.first_day), lit(calendar.last_day))
    day = col("full_date")
    return (
        spark.tvf.explode(date_range)
        .toDF("full_date")
        .select(
            date_key(day).alias("date_key"),
            day,
            year(day).cast("long").alias("year"),
            quarter(day).cast("long").alias("quarter"),
            month(day).cast("long").alias("month"),
            date_format(day, "MMMM").alias("month_name"),
            week_of_year(day).alias("week_of_year"),
            dayofmonth(day).cast("long").alias("day_of_month"),
            dayofweek(day).cast("long").alias("day_of_week"),
            date_format(day, "EEEE").alias("day_name"),
            dayofweek(day).isin(1, 7).alias("is_weekend"),
        )
    )


def build_currency_dimension(staged_rates: DataFrame) -> DataFrame:
    """Return the latest exchange rate and its date for each quoted currency."""
    precedence = ["rate_date", "fetched_at", "rate_to_usd"]
    return latest_per_key(staged_rates, ["currency_code"], precedence).select(
        "currency_code",
        col("rate_to_usd").alias("latest_rate_to_usd"),
        col("rate_date").alias("rate_as_of"),
    )


def build_store_dimension(staged_orders: DataFrame) -> DataFrame:
    """Return the distinct stores in orders, assigning each a stable location by hashing its key."""
    location_index = pmod(xxhash64("store_key"), len(STORE_LOCATIONS)).cast("int")
    cities, regions, countries = (lit(list(values)) for values in zip(*STORE_LOCATIONS))
    stores = staged_orders.select("store_key").dropna().distinct()
    return stores.select(
        "store_key",
        concat(lit("Store "), "store_key").alias("store_name"),
        cities[location_index].alias("city"),
        regions[location_index].alias("region"),
        countries[location_index].alias("country"),
    )
