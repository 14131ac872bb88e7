"""Sketch-based approximations of dashboard metrics that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from orderlake.functions.dates import month_start, utc_day
from orderlake.functions.sketches import distinct_sketch

_TRAILING_DAYS = 30


def active_customers(staged_orders: DataFrame) -> DataFrame:
    """Estimate each store's distinct customers per day and over the trailing 30 days.

    Orders are scanned once to build an HLL sketch per store and day. The trailing count merges
    those sketches, so its cost does not grow with order volume.
    """
    daily_sketches = (
        staged_orders.dropna(subset=["store_key", "customer_id"])
        .groupBy("store_key", utc_day("order_date").alias("order_day"))
        .agg(
            count("*").alias("orders"),
            distinct_sketch(col("customer_id")).alias("customers"),
        )
    )
    trailing_window = (
        Window.partitionBy("store_key")
        .orderBy(unix_date("order_day"))
        .rangeBetween(1 - _TRAILING_DAYS, 0)
    )
    return daily_sketches.select(
        "store_key",
        "order_day",
        "orders",
        hll_sketch_estimate("customers").alias("customers_day"),
        hll_sketch_estimate(hll_union_agg("customers").over(trailing_window)).alias(
            "customers_30d"
        ),
    )


def order_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value, per month and overall.

    The overall row has a null month. Each estimate is an observed amount, with a relative rank
    error of at most about ``1 / accuracy``.
    """
    percentiles = percentile_approx("total_amount_usd", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.filter(col("total_amount_usd").isNotNull())
        .withColumn("order_month", month_start("order_date"))
        .rollup("order_month")
        .agg(
            count("*").alias("orders"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )
