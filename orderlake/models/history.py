"""History tables for point-in-time queries on orders and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnotnull, lag, lead, row_number, unix_micros

from orderlake.functions.text import strip
from orderlake.models.changes import change_time, operation, version_precedence
from orderlake.models.staging import customer_precedence
from orderlake.operators.latest import latest_per_key
from orderlake.operators.lookup import join_lookup
from orderlake.operators.ranges import compute_range_boundaries, range_index
from orderlake.operators.sequences import with_sequence_position
from orderlake.session import get_shuffle_partitions


def build_order_history(raw_orders: DataFrame) -> DataFrame:
    """Convert the CDC log into contiguous, non-overlapping validity periods.

    There is one version per order and change time, including deletes. Versions are numbered within
    time buckets that each hold an equal share of the log. Bursts of changes get narrower buckets,
    so even for a skewed order, no task sorts more than an even share of all rows.
    """
    changes = raw_orders.withColumn("valid_from", change_time()).filter(
        isnotnull("order_id") & isnotnull("valid_from")
    )
    micros = unix_micros("valid_from")
    time_bucket = range_index(
        micros,
        compute_range_boundaries(
            changes, micros, get_shuffle_partitions(changes.sparkSession)
        ),
    )
    versions = latest_per_key(changes, ["order_id", "valid_from"], version_precedence())
    return with_sequence_position(
        versions, ["order_id"], "valid_from", block=time_bucket
    ).select(
        "order_id",
        (col("preceding") + 1).alias("version_no"),
        "valid_from",
        col("successor").alias("valid_to"),
        operation().alias("cdc_operation"),
        "customer_id",
        "product_id",
        "quantity",
        "unit_price_local",
        "order_date",
        (col("successor").isNull() & (operation() != "D")).alias("is_current"),
    )


def with_load_time(df: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Add ``loaded_at`` to raw rows: their run's start time, or null if the run was not logged."""
    run_start_times = load_runs.select("run_id", "start_time").toDF(
        "pipeline_run_id", "loaded_at"
    )
    return join_lookup(df, run_start_times, "pipeline_run_id")


def customer_segment_history(
    raw_customers: DataFrame, load_runs: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer and continuous period in a segment.

    Records take effect at their run's start time; those from unlogged runs have no timestamp and are
    dropped. Deduplicating per customer and run first bounds each window partition by the run count.
    """
    snapshots = with_load_time(raw_customers, load_runs).dropna(subset="loaded_at")
    segments = latest_per_key(
        snapshots, ["customer_id", "loaded_at"], customer_precedence()
    ).select(
        "customer_id",
        strip("customer_segment").alias("customer_segment"),
        col("loaded_at").alias("valid_from"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_unchanged = col("customer_segment").eqNullSafe(
        lag("customer_segment").over(customer_window)
    )
    is_new_version = (row_number().over(customer_window) == 1) | ~is_unchanged
    return (
        segments.withColumn("opens_stretch", is_new_version)
        .filter("opens_stretch")
        .select(
            "customer_id",
            row_number().over(customer_window).cast("long").alias("version_no"),
            "customer_segment",
            "valid_from",
            lead("valid_from").over(customer_window).alias("valid_to"),
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
