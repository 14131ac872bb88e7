"""Streaming jobs that maintain the fact table and store revenue from the order change log.

Both store the latest version of each order in Parquet and rank each batch against that state using
the staging logic. Deletes are retained as tombstones so that a late-arriving older version cannot
restore a deleted order. Future-dated orders are deferred until the first batch on or after their
order date.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.dates import month_start, utc_day
from orderlake.models.changes import is_live, operation
from orderlake.models.facts import build_order_facts
from orderlake.models.staging import clean_active_orders
from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import DAY, DOUBLE, LONG, RAW_TABLES, STRING, schema
from orderlake.settings import DEFAULT_CALENDAR, Calendar
from orderlake.sources.tables import PartitionedTable
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.winners import LatestVersionStore

_LEDGER_SCHEMA = schema(
    order_id=LONG, order_date=DAY, store_key=STRING, total_amount_usd=DOUBLE
)
_STORE_REVENUE_SCHEMA = schema(
    order_day=DAY, store_key=STRING, orders=LONG, revenue=DOUBLE, month=DAY
)


@dataclass(frozen=True)
class Pricing:
    """Builds fact rows from a batch of latest order versions.

    ``staged_rates`` is called for every batch, so a long-running stream picks up new rates. If
    ``as_of`` is not set, each batch uses the current UTC date.
    """

    staged_rates: Callable[[], DataFrame]
    as_of: date | None = None
    calendar: Calendar = DEFAULT_CALENDAR

    def today(self) -> date:
        return self.as_of or datetime.now(UTC).date()

    def facts(self, latest_versions: DataFrame, as_of: date) -> DataFrame:
        return build_order_facts(
            clean_active_orders(latest_versions, as_of),
            self.staged_rates(),
            self.calendar,
        )


def merge_facts(
    changes: DataFrame, warehouse: Warehouse, pricing: Pricing
) -> DataStreamWriter:
    """Merge inserts, updates and deletes into the fact table, regardless of arrival order.

    The stream must be the table's only writer from the start. Its state tracks each order's date
    partition, so a batch scans only those partitions for existing rows and rewrites only the ones
    that change.
    """

    def merge_batch(
        deletes: DataFrame, facts: DataFrame, affected_days: list[str]
    ) -> None:
        warehouse.fact.merge(
            facts,
            key="order_id",
            deletes=deletes,
            partitions=affected_days,
            replayable=True,
        )

    return _foreach_fact_batch(changes, warehouse, pricing, "fact_orders", merge_batch)


def get_store_revenue_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the output table of ``total_store_revenue``, partitioned by month."""
    path = f"{warehouse.root}/streams/store_revenue"
    return PartitionedTable(
        warehouse.spark, path, _STORE_REVENUE_SCHEMA, "month", ("order_day",)
    )


def total_store_revenue(
    changes: DataFrame, warehouse: Warehouse, pricing: Pricing
) -> DataStreamWriter:
    """Maintain daily order counts and revenue per store as orders are updated, moved or deleted.

    A narrow ledger table, partitioned by day, holds each order's contribution, and the days
    affected by a batch are re-aggregated from it. Applying deltas instead would accumulate
    floating-point error and double-count replayed batches.
    """
    path = f"{warehouse.root}/streams/store_revenue_ledger"
    ledger = PartitionedTable(warehouse.spark, path, _LEDGER_SCHEMA, "order_date")
    revenue_table = get_store_revenue_table(warehouse)

    def update_totals(
        deletes: DataFrame, facts: DataFrame, affected_days: list[str]
    ) -> None:
        ledger.merge(
            facts,
            key="order_id",
            deletes=deletes,
            partitions=affected_days,
            replayable=True,
        )
        totals = (
            ledger.read_partitions(affected_days)
            .groupBy(col("order_date").alias("order_day"), "store_key")
            .agg(count("*").alias("orders"), F.sum("total_amount_usd").alias("revenue"))
            .withColumn("month", month_start("order_day"))
        )
        day_strings_df = create_small_dataframe(
            warehouse.spark, zip(affected_days), schema(order_day=STRING)
        )
        affected_days_df = day_strings_df.select(col("order_day").cast(DAY))
        affected_months = sorted({f"{day[:-2]}01" for day in affected_days})
        revenue_table.merge(
            totals,
            key="order_day",
            deletes=affected_days_df,
            partitions=affected_months,
        )

    return _foreach_fact_batch(
        changes, warehouse, pricing, "store_revenue", update_totals
    )


def _foreach_fact_batch(
    changes: DataFrame,
    warehouse: Warehouse,
    pricing: Pricing,
    stream_name: str,
    apply_changes: Callable[[DataFrame, DataFrame, list[str]], None],
) -> DataStreamWriter:
    """Call ``apply_changes`` with each batch's orders to delete, facts to upsert and affected days.

    The affected days are the order dates of each order's previous and current latest version.
    Orders with many versions are partially aggregated before the shuffle.
    """
    version_store = LatestVersionStore(
        warehouse.spark, warehouse.stream_progress(f"{stream_name}_winners")
    )
    deferred_table = warehouse.table(
        f"streams/{stream_name}_waiting", RAW_TABLES["raw_orders"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        today = pricing.today()
        deferred_table.recover()
        with version_store.before(batch, batch_id) as previous:
            current = version_store.add(previous.unionByName(batch), batch_id)
            if deferred_table.location.exists():
                current = current.unionByName(
                    deferred_table.read().join(current, "order_id", "left_anti")
                )
            order_dates = current.unionByName(previous).select(
                utc_day("order_date").alias("order_date")
            )
            affected_days = warehouse.fact.partitions_of(
                order_dates.distinct().dropna()
            )
        deletes = current.filter(~is_live(today).eqNullSafe(True))
        apply_changes(deletes, pricing.facts(current, today), affected_days)
        if pricing.as_of is None:
            is_deferred = (utc_day("order_date") > today) & (operation() != "D")
            deferred_table.replace(current.filter(is_deferred))

    versions = changes.select(*RAW_TABLES["raw_orders"].names)
    return versions.writeStream.foreachBatch(process_batch)
