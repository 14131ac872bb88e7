"""Product sales, catalog and margin reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from orderlake.functions.money import order_revenue, to_cents
from orderlake.operators.lookup import join_lookup

_ROUNDING_TOLERANCE_USD = 0.005


def category_label() -> Column:
    """Return the product category, replacing null with ``Uncategorized``."""
    return coalesce("category", lit("Uncategorized")).alias("category")


def top_products(facts: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """Return the top products by revenue, combining those with the same name and category."""
    sales = facts.groupBy("product_id").agg(
        F.sum(order_revenue()).alias("revenue"), F.sum("quantity").alias("units_sold")
    )
    return (
        sales.join(products, "product_id")
        .groupBy("product_name", category_label())
        .agg(
            to_cents(F.sum("revenue")).alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
        .orderBy(desc("revenue"), asc_nulls_last("product_name"), "category")
        .limit(top)
    )


def revenue_by_category(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue, order count and distinct buyers per category, sorted by descending revenue."""
    return (
        join_lookup(
            facts,
            products.select("product_id", category_label()),
            "product_id",
            "inner",
        )
        .groupBy("category")
        .agg(
            to_cents(F.sum(order_revenue())).alias("revenue"),
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("unique_buyers"),
        )
        .orderBy(desc("revenue"))
    )


def catalog_summary(products: DataFrame) -> DataFrame:
    """Count products, brands and subcategories per category, sorted by descending product count."""
    return (
        products.groupBy(category_label())
        .agg(
            count("product_id").alias("products"),
            count_distinct("brand").alias("brands"),
            count_distinct("subcategory").alias("subcategories"),
        )
        .orderBy(desc("products"))
    )


def supplier_margin(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute gross margin per supplier from orders with a non-null USD amount and unit cost.

    Orders with a stale rate are excluded because their amounts are not true USD values. The margin
    rate is null when revenue rounds to less than one cent.
    """
    sales = (
        facts.filter(col("total_amount_usd").isNotNull() & ~col("rate_is_stale"))
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            F.sum("total_amount_usd").alias("revenue"),
            F.sum(col("quantity").cast("double")).alias("units"),
        )
    )
    revenue = col("revenue")
    return (
        sales.join(products.dropna(subset="unit_cost"), "product_id")
        .groupBy("supplier_id")
        .agg(
            count("*").alias("products"),
            F.sum("orders").alias("orders"),
            F.sum(revenue).alias("revenue"),
            F.sum(col("units") * col("unit_cost")).alias("cost"),
        )
        .withColumn("margin", revenue - col("cost"))
        .withColumn(
            "margin_rate",
            when(revenue >= _ROUNDING_TOLERANCE_USD, col("margin") / revenue),
        )
    )
