"""Queries that replay an exported table through a streaming job and return its final output.

Each table is split by time into three batches, and the middle one is delivered last so that every
job receives late data. The job stops after each batch and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.dates import utc_day
from orderlake.models.changes import change_time
from orderlake.models.queries import load_snapshot_models
from orderlake.operators.frames import cached, union_all
from orderlake.settings import Run
from orderlake.sources.drops import unpack_files
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import catalog, facts, feed
from orderlake.streaming.runner import (
    run_available_now,
    split_by_time,
    read_parquet_stream,
)
from orderlake.validation.contract import extract_failed_fields
from orderlake.validation.feeds import ORDERS


def stream_order_ingest(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the destination zone and load day of each streamed order record."""
    warehouse = _replay_order_feed(Snapshot(spark, data_dir), run, feed.land_orders)
    bronze = warehouse.bronze.read_with_origin(
        ORDERS.name, ORDERS.bronze_schema
    ).select(
        "record_id",
        lit("bronze").alias("zone"),
        "load_day",
        "order_id",
        "order_date",
        lit("").alias("failed_fields"),
    )
    quarantined = ORDERS.quarantined(warehouse).select(
        "raw_record.record_id",
        lit("quarantine").alias("zone"),
        utc_day("raw_record.received_at").alias("load_day"),
        extract_failed_fields(),
    )
    return union_all([bronze, quarantined])


def stream_change_dedup(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the deduplicated valid order changes from the streamed feed."""
    warehouse = _replay_order_feed(
        Snapshot(spark, data_dir), run, feed.deduplicate_changes
    )
    return feed.get_distinct_changes_table(warehouse).read().drop("change_day", "batch")


def stream_quarantine_alerts(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the record count, reject count and alert flag for each hour of the streamed feed."""
    warehouse = _replay_order_feed(Snapshot(spark, data_dir), run, feed.watch_rejects)
    return feed.get_hourly_rejects_table(warehouse).read()


def stream_fact_merge(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Stream the full change log into an empty fact table and return the result."""
    return _replay_change_log(spark, data_dir, run, facts.merge_facts).fact.read()


def stream_daily_store_revenue(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return order counts and revenue per day and store after streaming the full change log."""
    warehouse = _replay_change_log(spark, data_dir, run, facts.total_store_revenue)
    return facts.get_store_revenue_table(warehouse).read().drop("month")


def stream_supplier_drops(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the current catalog after streaming all supplier files through the drop folder."""
    warehouse = Warehouse.in_scratch(spark)
    supplier_files = Snapshot(spark, data_dir).read("supplier_files")
    for batch in _build_out_of_order_batches(supplier_files, col("received_at")):
        drop_folder = unpack_files(batch, f"{warehouse.root}/inbox")
        writer = catalog.maintain_catalog(drop_folder.stream(), warehouse, now=run.now)
        run_available_now(writer, warehouse.stream_progress("drops"))
    return catalog.get_current_catalog_table(warehouse).read().drop("bucket")


def _replay_order_feed(
    snapshot: Snapshot, run: Run, job: Callable[..., DataStreamWriter]
) -> Warehouse:
    records = snapshot.read("order_feed")
    return _replay(records, col("received_at"), lambda *args: job(*args, now=run.now))


def _replay_change_log(
    spark: SparkSession, data_dir: str, run: Run, job: Callable[..., DataStreamWriter]
) -> Warehouse:
    models = load_snapshot_models(spark, data_dir, run)
    fact_builder = facts.Pricing(lambda: models.stg_exchange_rates, models.as_of)
    with cached(models.stg_exchange_rates):
        return _replay(
            models.raw_orders, change_time(), lambda *args: job(*args, fact_builder)
        )


def _replay(
    df: DataFrame,
    time_col: Column,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
) -> Warehouse:
    warehouse = Warehouse.in_scratch(df.sparkSession)
    inbox = warehouse.table("inbox", df.schema)
    for batch in _build_out_of_order_batches(df, time_col):
        inbox.append(batch)
        stream = read_parquet_stream(warehouse.spark, inbox.path, inbox.schema)
        run_available_now(job(stream, warehouse), warehouse.stream_progress("replay"))
    return warehouse


def _build_out_of_order_batches(df: DataFrame, time_col: Column) -> list[DataFrame]:
    first, second, third = split_by_time(df, time_col, count=3)
    return [first, third, second]
