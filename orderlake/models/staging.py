"""Staging models: the current state of the raw tables, typed and cleaned.

Deduplication always runs before cleaning, so rows are selected by their original source
values.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from orderlake.functions.parsing import parse_day, parse_instant
from orderlake.functions.text import clean_code, clean_email, strip
from orderlake.models.changes import change_time, is_live, operation, version_precedence
from orderlake.operators.frames import union_all
from orderlake.operators.latest import latest_per_key
from orderlake.operators.lookup import join_lookup
from orderlake.schemas import RAW_TABLES
from orderlake.scratch import stored

# Product attributes shared by orders and supplier catalogs, and those only suppliers provide.
PRODUCT_TEXT_COLUMNS = ("product_name", "category", "subcategory")
SUPPLIER_COLUMNS = ("brand", "supplier_id", "unit_cost")


def stage_orders(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Deduplicate the CDC log to one cleaned row per order that is active on the as-of date."""
    return clean_active_orders(get_latest_versions(raw_orders), as_of)


def get_order_ids_in_date_range(
    raw_orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return IDs of orders with any version in the date range. Allows Parquet filter pushdown."""
    bounds = datetime.combine(start_date, time.min, UTC), datetime.combine(
        end_date, time.max, UTC
    )
    return (
        raw_orders.filter(col("order_date").between(*bounds))
        .select("order_id")
        .distinct()
    )


def get_order_versions(raw_orders: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Return all CDC rows for the given order IDs.

    The IDs are materialized first so the planner knows their actual size. Filtering on their
    min/max range lets the Parquet reader skip most of the historical log.
    """
    id_range = Observation()
    bounds = F.min("order_id").alias("lowest"), F.max("order_id").alias("highest")
    order_ids = stored(order_ids.observe(id_range, *bounds), "order-ids")
    in_range = col("order_id").between(id_range.get["lowest"], id_range.get["highest"])
    return raw_orders.filter(in_range).join(order_ids, "order_id", "left_semi")


def get_latest_versions(raw_orders: DataFrame) -> DataFrame:
    """Return the latest raw row for each order, including deletes."""
    return latest_per_key(raw_orders, ["order_id"], version_precedence())


def clean_active_orders(
    latest_versions: DataFrame, as_of: date, *extra_columns: str
) -> DataFrame:
    """Clean each order's latest version, dropping deleted, undated and future-dated orders.

    These orders are excluded entirely, with no fallback to an older version.
    """
    return latest_versions.filter(is_live(as_of)).select(
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price_local",
        clean_code("currency_code").alias("currency_code"),
        "order_date",
        strip("store_key").alias("store_key"),
        operation().alias("cdc_operation"),
        change_time().alias("updated_at"),
        "pipeline_run_id",
        *extra_columns,
    )


def customer_precedence() -> list[str]:
    """Return the sort columns. Customers have no update time, so raw signup date text is first."""
    return ["signup_date", *RAW_TABLES["raw_customers"].names]


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Return one cleaned record per customer. Unparseable signup dates become null."""
    return latest_per_key(raw_customers, ["customer_id"], customer_precedence()).select(
        "customer_id",
        strip("name").alias("name"),
        clean_email("email").alias("email"),
        strip("city").alias("city"),
        clean_code("country").alias("country"),
        parse_day(col("signup_date")).alias("signup_date"),
        strip("customer_segment").alias("customer_segment"),
    )


def stage_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Return the latest rate per currency and date. Variant spellings of a code are not merged."""
    precedence = ["fetched_at", *RAW_TABLES["raw_exchange_rates"].names]
    return latest_per_key(raw_rates, ["currency_code", "rate_date"], precedence).select(
        clean_code("currency_code").alias("currency_code"),
        "rate_to_usd",
        clean_code("base_currency").alias("base_currency"),
        parse_day(col("rate_date")).alias("rate_date"),
        parse_instant(col("fetched_at")).alias("fetched_at"),
        "pipeline_run_id",
    )


def stage_supplier_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Drop catalog rows with no product ID and trim text, keeping the source file and run ID."""
    return raw_catalog.filter(col("product_id").isNotNull()).withColumns(
        {name: strip(name) for name in (*PRODUCT_TEXT_COLUMNS, "brand")}
    )


def get_product_descriptions(raw_orders: DataFrame) -> DataFrame:
    """Return the distinct product descriptions found in orders and when each was last used."""
    return (
        raw_orders.filter(col("product_id").isNotNull())
        .groupBy("product_id", *PRODUCT_TEXT_COLUMNS)
        .agg(F.max(change_time()).alias("last_used"))
    )


def stage_products(raw_orders: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Join each catalog row to every description of its product found in orders.

    Non-null catalog values take precedence, and products in only one source are kept. A product
    can therefore have several rows, which is how the uniqueness assertion detects conflicts.

    The full outer join is written as the union of a left join and an anti join, because Spark can
    split skewed partitions for those join types but not for a full outer join.
    """
    descriptions = get_product_descriptions(raw_orders).drop("last_used")
    joined = join_lookup(
        raw_catalog.alias("catalog"), descriptions.alias("orders"), "product_id"
    )
    catalog_ids = raw_catalog.select("product_id").distinct()
    unmatched = join_lookup(descriptions, catalog_ids, "product_id", "left_anti")
    return union_all([coalesce_product_columns(joined), unmatched])


def count_staged_products(raw_orders: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Count ``occurrences`` of each product ID in ``stage_products`` without running its join."""
    sources = {"described": get_product_descriptions(raw_orders), "listed": raw_catalog}
    description_count, catalog_count = (
        greatest(count(name), lit(1)) for name in sources
    )
    return (
        union_all(
            df.select("product_id", lit(1).alias(name)) for name, df in sources.items()
        )
        .groupBy("product_id")
        .agg((description_count * catalog_count).alias("occurrences"))
    )


def coalesce_product_columns(joined: DataFrame) -> DataFrame:
    """Select product columns from a join, preferring the ``catalog`` alias over ``orders``."""
    return joined.select(
        "product_id",
        *[
            coalesce(f"catalog.{name}", f"orders.{name}").alias(name)
            for name in PRODUCT_TEXT_COLUMNS
        ],
        *SUPPLIER_COLUMNS,
    )
