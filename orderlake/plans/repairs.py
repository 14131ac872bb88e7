"""Repair jobs: fix fact table drift, roll back failed runs and replay quarantined records."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, struct, when

from orderlake.functions.text import clean_code
from orderlake.models.changes import is_live, version_precedence
from orderlake.operators.frames import union_all
from orderlake.operators.latest import latest_per_key
from orderlake.operators.lookup import join_lookup
from orderlake.schemas import FACT_ORDERS, LONG, RAW_TABLES, STRING, schema
from orderlake.scratch import checkpoint
from orderlake.session import run_concurrently
from orderlake.settings import Run
from orderlake.sources.files import validate_folder_name
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse
from orderlake.validation.contract import (
    ValidationResult,
    extract_failed_fields,
    is_valid,
)
from orderlake.validation.feeds import CUSTOMERS, ORDERS, Feed

FACT_DIFF_SCHEMA = schema(
    order_id=LONG, action=STRING, stored=FACT_ORDERS, correct=FACT_ORDERS
)


def diff_fact_tables(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the orders that differ between two fact tables, with both rows and a repair action."""

    def pack_rows(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select("order_id", struct(*FACT_ORDERS.names).alias(alias))

    action = (
        when(isnull("stored"), "insert")
        .when(isnull("correct"), "delete")
        .otherwise("update")
    )
    return (
        pack_rows(stored_df, "stored")
        .join(pack_rows(expected_df, "correct"), "order_id", "full_outer")
        .filter(~col("stored").eqNullSafe(col("correct")))
        .select("order_id", action.alias("action"), "stored", "correct")
    )


def repair_fact_drift(
    warehouse: Warehouse, expected_df: DataFrame, run_id: str
) -> DataFrame:
    """Reconcile the fact table with ``expected_df``, rewriting only the affected date partitions.

    The diff is persisted before it is merged, so it serves as an audit trail and a retry of the
    run applies the same changes. Returns the diff with order dates and amounts.
    """
    fact_table = warehouse.fact
    fact_table.recover()
    repair_log = warehouse.table("metadata/fact_repairs", FACT_DIFF_SCHEMA).batch(
        run_id
    )
    if not repair_log.is_complete():
        repair_log.replace(diff_fact_tables(fact_table.read(), expected_df))

    diff_df = repair_log.read()
    is_delete = col("action") == "delete"
    order_dates = explode(array("stored.order_date", "correct.order_date")).alias(
        "order_date"
    )
    fact_table.merge(
        diff_df.filter(~is_delete).select("correct.*"),
        key="order_id",
        deletes=diff_df.filter(is_delete),
        partitions=fact_table.partitions_of(diff_df.select(order_dates).dropna()),
    )
    return diff_df.select(
        "order_id",
        "action",
        col("stored.order_date").alias("stored_day"),
        col("correct.order_date").alias("correct_day"),
        col("stored.total_amount_usd").alias("stored_amount"),
        col("correct.total_amount_usd").alias("correct_amount"),
    )


def get_rollback_table(warehouse: Warehouse, run_id: str, subset: str) -> Table:
    """Return the table holding a rollback's ``kept`` or ``withdrawn`` order rows."""
    return warehouse.table(
        f"rollbacks/{validate_folder_name(run_id)}/{subset}", RAW_TABLES["raw_orders"]
    )


def roll_back_failed_runs(
    warehouse: Warehouse, raw_orders: DataFrame, load_runs: DataFrame, run: Run
) -> DataFrame:
    """Split the order change log into rows from unsuccessful runs and all other rows.

    Both subsets are persisted and the log is not modified. Unlogged runs are treated as
    successful. Returns the staged orders ``removed``, ``restored`` or ``replaced`` as a result.
    """
    unsuccessful_runs = load_runs.filter(col("status") != "SUCCESS")
    rollback_ids = unsuccessful_runs.select(col("run_id").alias("pipeline_run_id"))
    join_types = {"kept": "left_anti", "withdrawn": "left_semi"}

    def write_subset(subset: str) -> DataFrame:
        table = get_rollback_table(warehouse, run.run_id, subset)
        table.replace(
            join_lookup(raw_orders, rollback_ids, "pipeline_run_id", join_types[subset])
        )
        return table.read().withColumn("is_kept", lit(subset == "kept"))

    return _compute_rollback_impact(
        union_all(run_concurrently(warehouse.spark, write_subset, join_types)), run.day
    )


def _compute_rollback_impact(change_log: DataFrame, as_of: date) -> DataFrame:
    """Compare each order's latest version before and after the rollback, in one aggregation."""
    version = struct(*version_precedence(), is_live(as_of).alias("is_live"))
    before, after = (
        when(latest.is_live, latest)
        for latest in (F.max(version), F.max(when(col("is_kept"), version)))
    )
    effect = when(before.isNull(), "restored").when(after.isNull(), "removed")
    return (
        change_log.groupBy("order_id")
        .agg(
            effect.otherwise("replaced").alias("effect"),
            before.pipeline_run_id.alias("run_before"),
            after.pipeline_run_id.alias("run_after"),
            before.change_time.alias("updated_before"),
            after.change_time.alias("updated_after"),
        )
        .filter(~col("run_before").eqNullSafe(col("run_after")))
    )


def replay_quarantined_orders(
    warehouse: Warehouse, run: Run, corrections: Mapping[str, Column] | None = None
) -> DataFrame:
    """Correct and revalidate quarantined orders, and load the valid ones into bronze.

    ``corrections`` maps field names to expressions over the raw record. By default only the
    currency code is normalized. Records already loaded by another run are skipped, so replays are
    idempotent. Returns the old and new validation results for every quarantined record.
    """
    if corrections is None:
        corrections = {"currency_code": clean_code("currency_code")}
    validation = _replay_quarantine(warehouse, ORDERS, run, corrections)
    typed_columns = ("order_id", "order_date", "currency_code")
    released_columns = [
        when(is_valid(), col(name)).alias(name) for name in typed_columns
    ]
    return _compare_validation_results(validation, *released_columns)


def replay_quarantined_customers(
    warehouse: Warehouse, run: Run, corrections: Mapping[str, Column] | None = None
) -> DataFrame:
    """Replay customers like ``replay_quarantined_orders``, normalizing the country by default.

    Returns the old and new validation results, joined to any row this run loaded for the record.
    """
    if corrections is None:
        corrections = {"country": clean_code("country")}
    validation = _replay_quarantine(warehouse, CUSTOMERS, run, corrections)
    landed_df = CUSTOMERS.landed(warehouse, run.run_id)
    return _compare_validation_results(validation).join(landed_df, "record_id", "left")


def _replay_quarantine(
    warehouse: Warehouse, feed: Feed, run: Run, corrections: Mapping[str, Column]
) -> ValidationResult:
    sort_columns = ["quarantined_at", "pipeline_run_id"]
    quarantined_df = feed.quarantined(warehouse).select(
        "raw_record.*", extract_failed_fields().alias("failed_before"), *sort_columns
    )
    latest_df = latest_per_key(quarantined_df, ["record_id"], sort_columns)
    validation = feed.judge(latest_df.withColumns(dict(corrections)), run.now)

    valid_df = validation.accepted(run).withColumn("load_day", lit(run.day))
    existing_df = feed.landed(warehouse).filter(col("pipeline_run_id") != run.run_id)
    new_df = checkpoint(valid_df.join(existing_df, "record_id", "left_anti"))
    warehouse.bronze.land(feed.name, new_df, run.run_id)
    return validation


def _compare_validation_results(
    validation: ValidationResult, *extra_columns: Column
) -> DataFrame:
    return validation.rows.select(
        "record_id",
        "raw_record.failed_before",
        col("failed_fields").alias("failed_after"),
        is_valid().alias("released"),
        *extra_columns,
    )
