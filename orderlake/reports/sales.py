"""Revenue reports by time period, currency and store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderlake.functions.money import local_amount, order_revenue, to_cents
from orderlake.operators.lookup import join_lookup
from orderlake.reports.products import category_label

_CALENDAR_COLUMNS = ("year", "quarter", "month")
_PERIODS = {
    "month": _CALENDAR_COLUMNS,
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "all": (),
}


def revenue_kpis(facts: DataFrame) -> DataFrame:
    """Return overall sales KPIs in a single row."""
    return facts.agg(
        count("*").alias("total_orders"),
        count_distinct("customer_id").alias("unique_customers"),
        to_cents(F.sum(order_revenue())).alias("total_revenue"),
        to_cents(avg(order_revenue())).alias("avg_order_value"),
        count_distinct("currency_code").alias("currencies_used"),
        count_distinct("store_key").alias("stores"),
    )


def daily_revenue(facts: DataFrame) -> DataFrame:
    """Return revenue and order count for each day with orders, sorted by date."""
    return (
        facts.groupBy(col("order_date").alias("order_day"))
        .agg(
            to_cents(F.sum(order_revenue())).alias("daily_revenue"),
            count("*").alias("daily_orders"),
        )
        .orderBy("order_day")
    )


def sales_calendar(facts: DataFrame, dates: DataFrame, as_of: date) -> DataFrame:
    """Return the date dimension through ``as_of``, with each day's order count and revenue.

    Days without orders are zero-filled so that gaps do not inflate averages by weekday or week.
    """
    sales = facts.groupBy("date_key").agg(
        count("*").alias("orders"), to_cents(F.sum(order_revenue())).alias("revenue")
    )
    report_dates = dates.filter(col("full_date") <= as_of)
    return report_dates.join(sales, "date_key", "left").withColumns(
        {name: zeroifnull(name) for name in ("orders", "revenue")}
    )


def revenue_by_currency(facts: DataFrame, top: int = 10) -> DataFrame:
    """Return the top currencies by local-currency revenue, without FX conversion."""
    return (
        facts.groupBy("currency_code")
        .agg(
            to_cents(F.sum(local_amount())).alias("revenue_local"),
            count("*").alias("orders"),
        )
        .orderBy(desc("revenue_local"), asc_nulls_last("currency_code"))
        .limit(top)
    )


def revenue_by_store(facts: DataFrame) -> DataFrame:
    """Return revenue, order count and distinct customers per store, sorted by descending revenue."""
    return (
        facts.groupBy("store_key")
        .agg(
            to_cents(F.sum(order_revenue())).alias("revenue"),
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
        )
        .orderBy(desc("revenue"))
    )


def revenue_calendar_rollup(
    facts: DataFrame, products: DataFrame, dates: DataFrame
) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per category and overall (null category).

    Orders outside the date dimension are excluded. Grouping sets with a distinct count would shuffle
    each customer's purchases eight times. Instead, a customer is counted only on their first purchase
    in each group. This makes buyer counts additive, so subtotals come from a small pre-aggregate.
    """
    dated_orders = join_lookup(
        facts, dates.select("date_key", *_CALENDAR_COLUMNS), "date_key", "inner"
    )
    purchases = (
        join_lookup(
            dated_orders, products.select("product_id", "category"), "product_id"
        )
        .groupBy(*_CALENDAR_COLUMNS, category_label(), "customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("total_amount_usd").alias("revenue"),
        )
    )
    rollup_levels = {
        f"buyers_{period}_{len(category_cols)}": (period, period_cols, category_cols)
        for category_cols in ((), ("category",))
        for period, period_cols in _PERIODS.items()
    }
    first_purchase_flags = {
        name: _is_first_purchase(period_cols, category_cols).cast("int")
        for name, (_, period_cols, category_cols) in rollup_levels.items()
    }
    group_cols = (*_CALENDAR_COLUMNS, "category")
    summary = (
        purchases.withColumns(first_purchase_flags)
        .groupBy(*group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("orders", "units", "revenue", *rollup_levels)
            ]
        )
    )
    rollup_structs = [
        struct(
            lit(period).alias("period"),
            *[
                when(lit(name in period_cols + category_cols), col(name)).alias(name)
                for name in group_cols
            ],
            col(buyers_col).alias("buyers"),
        )
        for buyers_col, (period, period_cols, category_cols) in rollup_levels.items()
    ]
    return (
        summary.select(inline(array(*rollup_structs)), "orders", "units", "revenue")
        .groupBy("period", *group_cols)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("orders", "buyers", "units", "revenue")
            ]
        )
        .withColumn("revenue", to_cents("revenue"))
    )


def _is_first_purchase(
    period_cols: tuple[str, ...], category_cols: tuple[str, ...]
) -> Column:
    """Flag each customer's first monthly aggregate row in a period, overall or per category.

    The input has at most one row per customer, month and category, regardless of order volume.
    """
    customer_window = Window.partitionBy("customer_id", *category_cols).orderBy(
        *_CALENDAR_COLUMNS
    )
    is_first = lag("year").over(customer_window).isNull()
    for name in period_cols:
        is_first |= lag(name).over(customer_window) != col(name)
    return col("customer_id").isNotNull() & is_first
