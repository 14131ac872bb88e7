"""Batch jobs that load a snapshot into a new warehouse. Each returns the output it stored."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from orderlake.models.changes import changed_at_or_before
from orderlake.models.queries import load_snapshot_models
from orderlake.models.star import Models
from orderlake.operators.frames import create_small_dataframe
from orderlake.plans import fact_loads, raw_loads, repairs
from orderlake.plans.audit import get_audit_table
from orderlake.plans.backfill import backfill_rates
from orderlake.plans.daily import run_daily
from orderlake.plans.dashboard import ensure_published, publish_dashboard
from orderlake.plans.ingest import Inbox, ingest, count_landed_per_file
from orderlake.plans.publish import publish_warehouse, profile_published_columns
from orderlake.plans.refresh import RefreshError, refresh
from orderlake.schemas import DAY, DOUBLE, BOOLEAN, LONG, RAW_TABLES, STRING, schema
from orderlake.session import apply_defaults, run_concurrently
from orderlake.settings import Run
from orderlake.sources.drops import DropFolder
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot
from orderlake.sources.warehouse import MARTS, Warehouse
from orderlake.sources.zones import JSON_LINES
from orderlake.validation.contract import extract_failed_fields
from orderlake.validation.feeds import CATALOG, CUSTOMERS, ORDERS, RATES

# File prefix and expected columns for price lists, which share the drop folder with the catalogs.
PRICE_LIST_CONFIG = {
    "prefix": "price_list_",
    "expected_columns": ("product_id", "unit_cost", "remarks"),
}


def inbox_midpoint(run: Run) -> datetime:
    """Return the midpoint of the four-week window covered by a snapshot's inboxes."""
    return datetime.combine(run.day - timedelta(days=13), time.min, UTC)


def build_full_inbox(snapshot: Snapshot) -> Inbox:
    """Build an ``Inbox`` with all four sources of a snapshot."""
    return Inbox(
        orders=snapshot.path("order_feed"),
        customers=snapshot.path("customer_feed"),
        rate_payloads=snapshot.path("fx_payloads"),
        supplier_files=snapshot.drop_folder(),
    )


def restore_warehouse(snapshot: Snapshot, table_names: Iterable[str]) -> Warehouse:
    """Create a scratch warehouse with copies of the given raw or state tables from a snapshot."""
    warehouse = Warehouse.in_scratch(snapshot.spark)

    def restore_table(name: str) -> None:
        if name == "file_manifest":
            warehouse.manifest.record(snapshot.read(name), "restored")
        elif name == "etl_watermarks":
            warehouse.watermarks.upsert(snapshot.read(name))
        elif name == "load_runs":
            get_audit_table(warehouse).adopt(snapshot.read(name))
        else:
            warehouse.raw(name).batch("restored").replace(snapshot.read(name))

    run_concurrently(snapshot.spark, restore_table, table_names)
    return warehouse


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Run the daily pipeline and return the fact table, which is empty if a gate blocked the load.

    Failed quality checks do not raise here; they are reflected in the run's audit table status.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, [*RAW_TABLES, "file_manifest"])
    with suppress(RefreshError):
        run_daily(warehouse, build_full_inbox(snapshot), run)
    return warehouse.fact.read()


def ingest_all_sources(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest all four sources in one run and return the record counts for each source."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["file_manifest"])
    run_id = run.run_id
    return create_small_dataframe(
        spark,
        [
            (
                result.source,
                run_id,
                result.extracted,
                result.valid,
                result.quarantined,
                result.loaded,
            )
            for result in ingest(warehouse, build_full_inbox(snapshot), run)
        ],
        schema(
            source=STRING,
            pipeline_run_id=STRING,
            **dict.fromkeys(("extracted", "valid", "quarantined", "loaded"), LONG),
        ),
    )


def ingest_dry_run(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Validate all four sources without loading them, and count records by failed fields."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["file_manifest"])
    return create_small_dataframe(
        spark,
        [
            (result.source, failed_fields, record_count, result.extracted)
            for result in ingest(
                warehouse, build_full_inbox(snapshot), run, dry_run=True
            )
            for failed_fields, record_count in result.outcomes.items()
        ],
        schema(source=STRING, failed_fields=STRING, records=LONG, source_records=LONG),
    )


def ingest_orders(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest the order feed and return the rows written to bronze."""
    return ORDERS.landed(_build_warehouse_with_orders(Snapshot(spark, data_dir), run))


def quarantine_orders(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest the order feed and return the quarantined records with their original values."""
    quarantined_df = ORDERS.quarantined(
        _build_warehouse_with_orders(Snapshot(spark, data_dir), run)
    )
    metadata_columns = ("contract", "pipeline_run_id", "quarantined_at")
    flattened_df = quarantined_df.select(
        "raw_record.*", extract_failed_fields(), *metadata_columns
    )
    return flattened_df.drop("received_at")


def quarantine_replay(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest orders, replay the quarantine a week later and return both validation results."""
    warehouse = _build_warehouse_with_orders(Snapshot(spark, data_dir), run)
    replay_run = Run("replay-1", run.now + timedelta(weeks=1))
    return repairs.replay_quarantined_orders(warehouse, replay_run)


def ingest_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest the customer feed and return the rows written to bronze."""
    warehouse = Warehouse.in_scratch(spark)
    inbox = Inbox(customers=Snapshot(spark, data_dir).path("customer_feed"))
    ingest(warehouse, inbox, run)
    return CUSTOMERS.landed(warehouse)


def quarantine_replay_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest customers, replay rejects with corrected countries; return both validation results."""
    warehouse = Warehouse.in_scratch(spark)
    ingest(
        warehouse, Inbox(customers=Snapshot(spark, data_dir).path("customer_feed")), run
    )
    return repairs.replay_quarantined_customers(
        warehouse, replace(run, run_id="replay-1")
    )


def ingest_exchange_rates(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest the exchange rate API responses and return the rates written to bronze."""
    warehouse = Warehouse.in_scratch(spark)
    inbox = Inbox(rate_payloads=Snapshot(spark, data_dir).path("fx_payloads"))
    ingest(warehouse, inbox, run)
    return RATES.landed(warehouse)


def ingest_supplier_files(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest supplier files not yet in the manifest and return the rows written to bronze."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["file_manifest"])
    ingest(warehouse, Inbox(supplier_files=snapshot.drop_folder()), run)
    return CATALOG.landed(warehouse)


def ingest_configured_drops(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Ingest price lists, then catalogs, from a shared folder and return a per-file report."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["file_manifest"])
    shared_path = snapshot.drop_folder(prefix="").path
    ingest(
        warehouse,
        Inbox(supplier_files=DropFolder(spark, shared_path, **PRICE_LIST_CONFIG)),
        run,
    )
    ingest(
        warehouse,
        Inbox(supplier_files=DropFolder(spark, shared_path)),
        replace(run, run_id="run-2"),
    )
    return count_landed_per_file(warehouse)


def bronze_jsonl_write(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Write earlier orders as Parquet and later ones as JSON Lines, then read both as one table."""
    warehouse = Warehouse.in_scratch(spark)
    orders_path = Snapshot(spark, data_dir).path("order_feed")
    ingest(warehouse, Inbox(orders_path, received_before=inbox_midpoint(run)), run)
    later_inbox = Inbox(orders_path, received_from=inbox_midpoint(run))
    ingest(
        warehouse, later_inbox, replace(run, run_id="run-2"), bronze_format=JSON_LINES
    )
    return warehouse.bronze.read_with_origin(ORDERS.name, ORDERS.bronze_schema).drop(
        "load_day"
    )


def raw_table_append(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Append valid changes after the watermark to ``raw_orders``; return the updated watermarks."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["raw_orders", "etl_watermarks"])
    validation = ORDERS.judge(snapshot.read("order_feed"), run.now)
    appended_count = raw_loads.append_new_changes(
        warehouse, validation.accepted(run), run.run_id
    )
    counts = {
        "rows_appended": appended_count,
        "table_rows": warehouse.read_raw("raw_orders").count(),
    }
    is_orders = col("table_name") == "raw_orders"
    return (
        snapshot.read("etl_watermarks")
        .withColumnRenamed("last_loaded_at", "previous_mark")
        .join(warehouse.watermarks.read(), "table_name", "right")
        .withColumns(
            {
                name: when(is_orders, count).cast("long")
                for name, count in counts.items()
            }
        )
    )


def gated_refresh(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Refresh one warehouse for each of the last three days, summarizing the marts each time."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    rows = []
    for days_back in (2, 1, 0):
        as_of = run.day - timedelta(days=days_back)
        try:
            report = refresh(warehouse, Models(snapshot.read, as_of))
        except RefreshError as error:
            report = error.report
        gates_passed = not report.gates.critical_failures
        failure_counts = (
            Counter(result.model for result in report.assertions.failed)
            if gates_passed
            else None
        )
        row_counts = run_concurrently(
            spark, lambda mart: warehouse.mart(mart).read().count(), MARTS
        )
        rows += [
            (
                as_of,
                mart,
                gates_passed,
                row_count,
                failure_counts[mart] if gates_passed else None,
            )
            for mart, row_count in zip(MARTS, row_counts)
        ]
    return create_small_dataframe(
        spark,
        rows,
        schema(
            as_of=DAY,
            mart=STRING,
            gates_passed=BOOLEAN,
            row_count=LONG,
            failed_assertions=LONG,
        ),
    )


def fact_orders_incremental(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the fact table after a full load a week ago and an incremental load today."""
    return _build_warehouse_with_incremental_fact(
        Snapshot(spark, data_dir), run
    ).fact.read()


def fact_drift_repair(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Repair an incrementally loaded fact table and return the changes that the load missed."""
    warehouse = _build_warehouse_with_incremental_fact(Snapshot(spark, data_dir), run)
    expected_df = load_snapshot_models(spark, data_dir, run).fact_orders
    return repairs.repair_fact_drift(warehouse, expected_df, run.run_id)


def fact_orders_watermark_merge(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Build the fact table as of its stored watermark, upsert all later changes and return it."""
    warehouse = restore_warehouse(Snapshot(spark, data_dir), ["etl_watermarks"])
    models = load_snapshot_models(spark, data_dir, run)
    watermark = warehouse.watermarks.get("fact_orders")
    if watermark is not None:
        loaded_changes_df = models.raw_orders.filter(changed_at_or_before(watermark))
        warehouse.fact.replace(
            fact_loads.build_facts_from_changes(loaded_changes_df, models)
        )
    fact_loads.merge_recent_changes(warehouse, models)
    return warehouse.fact.read()


def fx_rate_backfill(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Backfill pending rates into a warehouse with a fact table and return the revalued orders."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = restore_warehouse(snapshot, ["raw_exchange_rates"])
    warehouse.fact.replace(load_snapshot_models(spark, data_dir, run).fact_orders)
    return backfill_rates(warehouse, snapshot.path("fx_payloads"), run)


def warehouse_publish(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Publish the ``staging`` and ``marts`` schemas and profile them from a second session."""
    publish_warehouse(restore_warehouse(Snapshot(spark, data_dir), RAW_TABLES), run.day)
    return profile_published_columns(
        apply_defaults(spark.newSession()), "staging", "marts"
    )


def failed_run_rollback(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Roll back order rows from failed and unfinished runs, and return the orders that change."""
    snapshot = Snapshot(spark, data_dir)
    return repairs.roll_back_failed_runs(
        Warehouse.in_scratch(spark),
        snapshot.read("raw_orders"),
        snapshot.read("load_runs"),
        run,
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Publish the sixteen dashboard reports and return the control totals for each.

    If a report fails, ``DashboardError`` is raised after the remaining reports are written.
    """
    models = load_snapshot_models(spark, data_dir, run)
    with (
        models.materialized(
            "fact_orders", "stg_customers", "dim_products"
        ) as staged_models,
        staged_models.materialized("dim_customers") as materialized_models,
    ):
        results = publish_dashboard(Warehouse.in_scratch(spark), materialized_models)
    ensure_published(results)
    return create_small_dataframe(
        spark,
        [(result.report, result.row_count, result.revenue_total) for result in results],
        schema(report=STRING, row_count=LONG, revenue_total=DOUBLE),
    )


def _build_warehouse_with_orders(snapshot: Snapshot, run: Run) -> Warehouse:
    warehouse = Warehouse.in_scratch(snapshot.spark)
    ingest(warehouse, Inbox(orders=snapshot.path("order_feed")), run)
    return warehouse


def _build_warehouse_with_incremental_fact(snapshot: Snapshot, run: Run) -> Warehouse:
    warehouse = Warehouse.in_scratch(snapshot.spark)
    initial_load_time = datetime.combine(run.day - timedelta(weeks=1), time(6), UTC)
    initial_tables = {
        "raw_orders": snapshot.read("raw_orders").filter(
            changed_at_or_before(initial_load_time)
        )
    }
    initial_models = Models(snapshot.read, initial_load_time.date()).using(
        initial_tables
    )
    fact_loads.load_new_days(warehouse.fact, initial_models)
    fact_loads.load_new_days(warehouse.fact, Models(snapshot.read, run.day))
    return warehouse
