"""Incremental fact table loads. Neither deletes rows; ``repair_fact_drift`` handles deletes."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.models.changes import change_time, changed_after, changed_at_or_before
from orderlake.models.facts import build_order_facts
from orderlake.models.staging import stage_orders
from orderlake.models.star import Models
from orderlake.operators.frames import collect_utc_timestamp
from orderlake.sources.tables import PartitionedTable
from orderlake.sources.warehouse import Warehouse


def load_new_days(table: PartitionedTable, models: Models) -> None:
    """Upsert orders dated after the latest partition, or run a full load if the table is new.

    This daily load is cheap because it stages only orders that affect the new partitions. It misses
    late-arriving orders and updates to partitions that are already loaded.
    """
    table.recover()
    latest_partition = table.last_partition() if table.is_complete() else None
    if latest_partition is None:
        table.replace(models.fact_orders)
    else:
        incremental_models = models.since(
            date.fromisoformat(latest_partition) + timedelta(days=1)
        )
        table.merge(incremental_models.fact_orders, key="order_id")


def merge_recent_changes(warehouse: Warehouse, models: Models) -> None:
    """Upsert every order changed after the ``fact_orders`` watermark, regardless of order date.

    Only changes after the watermark are staged. The watermark advances after the merge completes,
    and never beyond the as-of date, so a bad timestamp cannot cause later changes to be skipped.
    """
    changes_df = models.raw_orders.filter(
        changed_after(warehouse.watermarks.get("fact_orders"))
    )
    warehouse.fact.merge(build_facts_from_changes(changes_df, models), key="order_id")
    warehouse.note_refresh(models.as_of)

    end_of_day = datetime.combine(models.as_of, time.max, UTC)
    new_watermark = collect_utc_timestamp(
        changes_df.filter(changed_at_or_before(end_of_day)), F.max(change_time())
    )
    if new_watermark is not None:
        warehouse.watermarks.set("fact_orders", new_watermark)


def build_facts_from_changes(changes_df: DataFrame, models: Models) -> DataFrame:
    """Build fact rows from a change log subset, using the rates and as-of date of ``models``."""
    staged_df = stage_orders(changes_df, models.as_of)
    return build_order_facts(staged_df, models.stg_exchange_rates, models.calendar)
