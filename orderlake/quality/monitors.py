"""Monitors over the full order history: volume, freshness, late arrivals and lineage.

Each monitor first aggregates orders by day, lag or run. Window functions run over those
aggregates, so window size scales with the date range rather than the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_micros,
    when,
    zeroifnull,
)

from orderlake.functions.dates import days_between, utc_day
from orderlake.models.history import with_load_time
from orderlake.operators.frames import union_all
from orderlake.settings import DEFAULT_CALENDAR, DEFAULT_THRESHOLDS, Thresholds

_BASELINE_DAYS = 7


def daily_volume_alerts(
    facts: DataFrame, as_of: date, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag days with low order volume, a high null customer rate or anomalous revenue.

    Revenue is compared with the average of the previous seven days. Every date from the first
    order in the calendar range through ``as_of`` gets a row, because a day with no orders is the
    most important case to alert on.
    """
    date_window = Window.orderBy("order_day")
    baseline_window = date_window.rowsBetween(-_BASELINE_DAYS, -1)
    has_baseline = row_number().over(date_window) > _BASELINE_DAYS
    baseline = col("baseline")
    is_anomaly = (
        F.abs(col("revenue") - baseline) > baseline * thresholds.revenue_deviation
    )
    return (
        _build_dense_daily_totals(facts, as_of)
        .withColumn(
            "baseline", when(has_baseline, avg("revenue").over(baseline_window))
        )
        .withColumns(
            {
                "low_volume": col("orders") < thresholds.min_daily_orders,
                "null_alert": col("null_customer_rate")
                >= thresholds.null_customer_rate,
                "revenue_alert": ((baseline > 0) & is_anomaly).eqNullSafe(True),
            }
        )
    )


def _build_dense_daily_totals(facts: DataFrame, as_of: date) -> DataFrame:
    metrics = {
        "orders": count("*"),
        "revenue": F.sum("total_amount_usd"),
        "null_customer_rate": avg(isnull("customer_id").cast("int")),
    }
    daily_df = facts.groupBy("order_date").agg(
        F.max("date_key").alias("date_key"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    date_window = Window.orderBy("order_date")
    gap_end = least(date_sub(lead("order_date").over(date_window), 1), lit(as_of))
    has_orders = col("order_day") == col("order_date")
    return (
        daily_df.withColumns(
            {"gap_end": gap_end, "begun": count("date_key").over(date_window) > 0}
        )
        .filter(col("begun") & (col("order_date") <= as_of))
        .withColumn("order_day", explode(sequence("order_date", "gap_end")))
        .select(
            "order_day",
            *[zeroifnull(when(has_orders, col(name))).alias(name) for name in metrics],
        )
    )


def check_store_freshness(
    staged_orders: DataFrame, as_of: date, since: date = DEFAULT_CALENDAR.first_day
) -> DataFrame:
    """Flag stores as stale when the time since their last order exceeds their longest prior gap.

    A store with a single order date has no prior gap and is stale after more than one day.
    """
    store_days = (
        staged_orders.select("store_key", utc_day("order_date").alias("day"))
        .filter(col("store_key").isNotNull() & (col("day") >= since))
        .distinct()
    )
    previous_order_day = F.lag("day").over(
        Window.partitionBy("store_key").orderBy("day")
    )
    return (
        store_days.withColumn("gap", days_between(previous_order_day, "day"))
        .groupBy("store_key")
        .agg(
            count("*").alias("active_days"),
            F.max("day").alias("last_order_day"),
            days_between(F.max("day"), lit(as_of)).alias("days_silent"),
            F.max("gap").alias("longest_gap_days"),
        )
        .withColumn(
            "is_stale", col("days_silent") > coalesce("longest_gap_days", lit(1))
        )
    )


def profile_late_arrivals(
    staged_orders: DataFrame, raw_orders: DataFrame, load_runs: DataFrame
) -> DataFrame:
    """Return the distribution of ingestion lag, in days from order date to first load.

    ``cumulative_share`` is the fraction of orders an incremental load captures with a lookback
    window of that many days. Orders that appear only in unlogged runs have a null lag.
    """
    arrivals = (
        with_load_time(raw_orders, load_runs)
        .groupBy("order_id")
        .agg(F.min("loaded_at").alias("arrived_at"))
    )
    lag = days_between(utc_day("order_date"), utc_day("arrived_at")).alias("lag_days")
    has_lag = col("lag_days").isNotNull()
    lag_window = Window.partitionBy(has_lag)
    share = F.sum("orders").over(lag_window.orderBy("lag_days")) / F.sum("orders").over(
        lag_window
    )
    return (
        staged_orders.join(arrivals, "order_id")
        .groupBy(lag)
        .agg(count("*").alias("orders"))
        .withColumn("cumulative_share", when(has_lag, share))
    )


def audit_run_lineage(
    load_runs: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each run's status and its row count in each table.

    The keys of ``tables`` name the count columns. ``needs_review`` flags runs that wrote rows
    but failed, never finished or were never logged.
    """
    row_counts = (
        union_all(
            df.select(col("pipeline_run_id").alias("run_id"), lit(1).alias(name))
            for name, df in tables.items()
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("all_rows"), *[count(name).alias(name) for name in tables]
        )
    )
    status = coalesce("status", lit("UNLOGGED"))
    return load_runs.join(row_counts, "run_id", "full_outer").select(
        "run_id",
        status.alias("status"),
        ((unix_micros("end_time") - unix_micros("start_time")) / 1e6).alias(
            "duration_seconds"
        ),
        *[zeroifnull(name).alias(name) for name in tables],
        ((status != "SUCCESS") & col("all_rows").isNotNull()).alias("needs_review"),
    )
