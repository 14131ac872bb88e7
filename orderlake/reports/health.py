"""Warehouse health reports: data freshness and reconciliation across layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    substring,
    when,
    zeroifnull,
)

from orderlake.functions.dates import utc_day
from orderlake.functions.money import local_amount
from orderlake.models.changes import operation
from orderlake.models.staging import get_latest_versions
from orderlake.models.star import Models
from orderlake.operators.frames import union_all

LAYERS = {
    "staging": (
        "raw_orders",
        "stg_orders",
        "stg_customers",
        "stg_products",
        "stg_exchange_rates",
    ),
    "marts": (
        "fact_orders",
        "dim_customers",
        "dim_products",
        "dim_date",
        "dim_currency",
    ),
}


def data_freshness(facts: DataFrame) -> DataFrame:
    """Return the fact table's date range, distinct pipeline run count and row count."""
    return facts.agg(
        F.max("order_date").alias("latest_order"),
        F.min("order_date").alias("earliest_order"),
        count_distinct("pipeline_run_id").alias("pipeline_runs"),
        count("*").alias("total_rows"),
    )


def dedup_reconciliation(
    raw_orders: DataFrame, staged_orders: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return raw, staging and fact row counts, and the number of duplicated fact order IDs.

    ``removed_rows`` counts every row dropped in staging, including duplicates, superseded versions,
    and deleted or future-dated orders.
    """
    rows_per_order = facts.groupBy("order_id").agg(count("*").alias("copies"))
    counts = union_all(
        [
            raw_orders.agg(count("*").alias("raw_rows")),
            staged_orders.agg(count("*").alias("staged_rows")),
            rows_per_order.agg(
                zeroifnull(F.sum("copies")).alias("mart_rows"),
                count_if(col("copies") > 1).alias("duplicate_count"),
            ),
        ]
    )
    summary = counts.agg(*[F.max(name).alias(name) for name in counts.columns])
    return summary.withColumn("removed_rows", col("raw_rows") - col("staged_rows"))


def staging_outcomes(raw_orders: DataFrame, as_of: date) -> DataFrame:
    """Count each run's raw rows by staging outcome, giving a breakdown of ``removed_rows``.

    Older versions and duplicates count as ``superseded``. The latest version of each order is
    classified as ``deleted``, ``undated``, ``future`` or ``staged``.
    """
    outcome = (
        when(operation() == "D", "deleted")
        .when(isnull("order_date"), "undated")
        .when(utc_day("order_date") > as_of, "future")
        .otherwise("staged")
    )
    outcomes = ("staged", "deleted", "undated", "future")
    latest_versions = get_latest_versions(raw_orders).select(
        "pipeline_run_id", outcome.alias("fate")
    )
    return (
        union_all([raw_orders.select("pipeline_run_id"), latest_versions])
        .groupBy("pipeline_run_id")
        .agg(
            count_if(isnull("fate")).alias("raw_rows"),
            *[count_if(col("fate") == name).alias(name) for name in outcomes],
        )
        .withColumn("superseded", col("raw_rows") - sum(col(name) for name in outcomes))
    )


def layer_row_counts(models: Models) -> DataFrame:
    """Return the row count of each table in ``LAYERS``."""
    return union_all(
        models.row_count(table).select(
            lit(table).alias("layer"), lit(zone).alias("zone"), "*"
        )
        for zone, tables in LAYERS.items()
        for table in tables
    )


def run_history(facts: DataFrame) -> DataFrame:
    """For each run, return the count and date range of orders whose current version it loaded."""
    return (
        facts.groupBy("pipeline_run_id")
        .agg(
            substring("pipeline_run_id", 1, 8).alias("run_short"),
            count("*").alias("records"),
            F.min("order_date").alias("earliest_order"),
            F.max("order_date").alias("latest_order"),
        )
        .orderBy("earliest_order")
    )


def fx_coverage(staged_rates: DataFrame) -> DataFrame:
    """Return the date range of FX rates. ``total_currencies`` counts currency-days, not currencies."""
    return staged_rates.agg(
        count("*").alias("total_currencies"),
        F.min("rate_date").alias("earliest_rate"),
        F.max("rate_date").alias("latest_rate"),
    )


def fx_rate_gaps(facts: DataFrame) -> DataFrame:
    """Return date ranges that need an FX rate backfill, with the affected order count and amount.

    A gap is a sequence of consecutive order dates for a currency whose orders matched no rate. The
    window operates on one row per currency and day.
    """
    daily_totals = (
        facts.filter(col("currency_code").isNotNull())
        .groupBy("currency_code", "order_date", "rate_is_stale")
        .agg(count("*").alias("orders"), F.sum(local_amount()).alias("amount_local"))
    )
    currency_window = Window.partitionBy("currency_code").orderBy("order_date")
    return (
        daily_totals.withColumn(
            "rated_days_before", count_if(~col("rate_is_stale")).over(currency_window)
        )
        .filter("rate_is_stale")
        .groupBy("currency_code", "rated_days_before")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            count("*").alias("order_days"),
            F.sum("orders").alias("orders"),
            F.sum("amount_local").alias("amount_local"),
        )
        .drop("rated_days_before")
    )
