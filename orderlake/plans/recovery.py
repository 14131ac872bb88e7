"""Crash recovery for runs that were killed before recording completion or failure."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, unix_micros, zeroifnull

from orderlake.operators.lookup import join_lookup
from orderlake.plans.audit import get_audit_table, get_latest_attempts
from orderlake.scratch import stored
from orderlake.session import run_concurrently
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse

_RUN_ID_COLUMN = "pipeline_run_id"


def recover_unfinished_runs(warehouse: Warehouse) -> DataFrame:
    """Roll back the raw order rows of every run that is still RUNNING, and mark it as FAILED.

    Call this only when no job is running, then re-ingest the affected records under a new run ID.
    Rows are archived before they are deleted from the raw table, and run statuses are updated last,
    so an interrupted recovery is safe to retry. Returns the unfinished runs' original audit rows.
    """
    unfinished_df = stored(
        get_latest_attempts(warehouse).filter(col("status") == "RUNNING"), "unfinished"
    )
    if unfinished_df.isEmpty():
        return unfinished_df

    runs_df = unfinished_df.select(col("run_id").alias(_RUN_ID_COLUMN))
    warehouse.withdrawn_runs.append(
        runs_df.join(warehouse.withdrawn_runs.read(), _RUN_ID_COLUMN, "left_anti")
    )
    _move_rows(runs_df, warehouse.raw("raw_orders"), warehouse.withdrawn_orders)

    end_time = greatest("start_time", lit(datetime.now(UTC)))
    duration_seconds = (unix_micros(end_time) - unix_micros("start_time")) / 1e6
    audit_updates = {
        "status": lit("FAILED"),
        "end_time": end_time,
        "duration_seconds": duration_seconds,
    }
    get_audit_table(warehouse).ended.append(unfinished_df.withColumns(audit_updates))
    return unfinished_df


def count_order_rows_per_run(warehouse: Warehouse) -> DataFrame:
    """Return the status and the raw and withdrawn order row counts for each audited run."""
    summary_df = get_latest_attempts(warehouse).select(
        "run_id", "status", col("end_time").isNotNull().alias("has_ended")
    )
    tables = {
        "raw_rows": warehouse.raw("raw_orders"),
        "withdrawn_rows": warehouse.withdrawn_orders,
    }
    for name, table in tables.items():
        counts_df = table.read().groupBy(_RUN_ID_COLUMN).count().toDF("run_id", name)
        summary_df = summary_df.join(counts_df, "run_id", "left").withColumn(
            name, zeroifnull(name)
        )
    return summary_df


def _move_rows(runs_df: DataFrame, table: Table, archive: Table) -> None:
    """Move the given runs' rows from ``table`` to ``archive``, rewriting only affected batches."""
    table.recover()
    unarchived_runs_df = runs_df.join(
        archive.read().select(_RUN_ID_COLUMN).distinct(), _RUN_ID_COLUMN, "left_anti"
    )
    archive.append(
        join_lookup(table.read(), unarchived_runs_df, _RUN_ID_COLUMN, "left_semi")
    )

    affected_batches_df = (
        table.read_with_batch()
        .select(_RUN_ID_COLUMN, "batch")
        .distinct()
        .join(runs_df, _RUN_ID_COLUMN, "left_semi")
    )
    batch_names = [
        name for (name,) in affected_batches_df.select("batch").distinct().collect()
    ]

    def delete_run_rows(batch: Table) -> None:
        batch.replace(join_lookup(batch.read(), runs_df, _RUN_ID_COLUMN, "left_anti"))

    run_concurrently(
        table.spark,
        delete_run_rows,
        [table] if None in batch_names else map(table.batch, batch_names),
    )
