"""Point-in-time revenue reports: month-end close reconciliation and segment attribution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    isnull,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderlake.functions.dates import month_start, utc_day
from orderlake.models.changes import change_time, version_precedence
from orderlake.models.facts import enrich_orders
from orderlake.models.history import with_load_time
from orderlake.models.staging import clean_active_orders
from orderlake.operators.lookup import join_lookup


def reconcile_month_close(
    raw_orders: DataFrame, load_runs: DataFrame, staged_rates: DataFrame, as_of: date
) -> DataFrame:
    """Compare each closed month's orders and revenue at close with current values, by change type.

    A month closes on the first day of the next month and includes rows that arrived by the end of
    that day. A row's arrival time is its run's start time, or its change time if the run was never
    logged. Relative to the close, each order is ``added``, ``removed``, ``changed`` (in quantity,
    price or rate) or ``unchanged``.
    """
    versions = enrich_orders(
        _get_closed_and_current_versions(raw_orders, load_runs, as_of), staged_rates
    )
    month = month_start("order_date")
    compared_fields = struct("quantity", "unit_price_local", "rate_to_usd")
    snapshots = ("closed", "current")
    orders = (
        versions.filter(add_months(month, 1) <= as_of)
        .groupBy("order_id", month.alias("order_month"))
        .agg(
            *(
                F.max(when(col(snapshot), compared_fields)).alias(snapshot)
                for snapshot in snapshots
            ),
            *(
                F.sum(when(col(snapshot), col("total_amount_usd"))).alias(
                    f"{snapshot}_revenue"
                )
                for snapshot in snapshots
            ),
        )
    )
    change_type = (
        when(isnull("closed"), "added")
        .when(isnull("current"), "removed")
        .when(col("closed").eqNullSafe(col("current")), "unchanged")
        .otherwise("changed")
    )
    return orders.groupBy("order_month", change_type.alias("effect")).agg(
        count("*").alias("orders"),
        *(
            zeroifnull(F.sum(f"{snapshot}_revenue")).alias(f"{snapshot}_revenue")
            for snapshot in snapshots
        ),
    )


def revenue_by_historical_segment(
    staged_orders: DataFrame, staged_rates: DataFrame, segment_history: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by the customer's segment at order time and current segment.

    Each customer's validity periods are collected into one array, bounded by the size of the run
    log. This avoids join fan-out and lets a skewed customer key be split across tasks.
    """
    period = struct("valid_from", "customer_segment")
    periods = segment_history.groupBy("customer_id").agg(
        collect_list(period).alias("periods")
    )

    def get_latest_segment(period_array: Column) -> Column:
        return coalesce(array_max(period_array)["customer_segment"], lit("Unknown"))

    started_periods = F.filter(
        "periods", lambda p: p["valid_from"] <= col("order_date")
    )
    segments = {
        "segment_then": get_latest_segment(started_periods),
        "segment_now": get_latest_segment(col("periods")),
    }
    attributed_orders = join_lookup(staged_orders, periods, "customer_id").withColumns(
        segments
    )
    return (
        enrich_orders(attributed_orders.drop("periods"), staged_rates)
        .groupBy(month_start("order_date").alias("order_month"), *segments)
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            F.sum("total_amount_usd").alias("revenue"),
        )
    )


def _get_closed_and_current_versions(
    raw_orders: DataFrame, load_runs: DataFrame, as_of: date
) -> DataFrame:
    """Return cleaned order versions in effect at their month's close (``closed``) or now (``current``).

    All closes are replayed in a single pass. The change log is first aggregated to one row per order
    and close date, so each window partition has at most one row per month.
    """
    arrival_date = utc_day(coalesce("loaded_at", change_time()))
    first_close = add_months(month_start(date_sub(arrival_date, 1)), 1).alias(
        "known_from"
    )
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_last("known_from"))
    latest_per_close = (
        with_load_time(raw_orders, load_runs)
        .groupBy("order_id", first_close)
        .agg(F.max(struct(*version_precedence())).alias("version"))
        .withColumns(
            {
                "version": F.max("version").over(order_window),
                "known_until": lead("known_from").over(order_window),
                "current": lead("order_id").over(order_window).isNull(),
            }
        )
        .select("order_id", "known_from", "known_until", "current", "version.*")
    )
    order_month_close = add_months(month_start(utc_day("order_date")), 1)
    is_superseded = (col("known_until") <= order_month_close).eqNullSafe(True)
    is_latest_at_close = (col("known_from") <= order_month_close) & ~is_superseded
    versions = latest_per_close.withColumn("closed", is_latest_at_close).filter(
        col("closed") | col("current")
    )
    return clean_active_orders(versions, as_of, "closed", "current")
