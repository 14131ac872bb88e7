"""Raw table loads: full reloads from bronze, per-run loads and watermark-based appends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.models.changes import change_time, changed_after
from orderlake.operators.frames import collect_utc_timestamp
from orderlake.operators.lookup import join_lookup
from orderlake.session import run_concurrently
from orderlake.sources.warehouse import Warehouse
from orderlake.sources.zones import Zone
from orderlake.validation.feeds import FEEDS, ORDERS, Feed


def reload_raw_tables(bronze: Zone, warehouse: Warehouse) -> dict[str, int]:
    """Overwrite each raw table with all bronze data for its source and return the row counts.

    Files are read with the raw table's schema, so columns missing from older files become null.
    Unknown sources are skipped, and tables whose source is absent are left unchanged. Orders from
    withdrawn runs are excluded.
    """

    def reload_feed(feed: Feed) -> tuple[str, int]:
        table = warehouse.raw(feed.raw_table)
        bronze_df = _exclude_withdrawn_runs(
            warehouse, feed, bronze.read(feed.name, table.schema)
        )
        return feed.raw_table, table.replace(bronze_df)

    available_feeds = [feed for feed in FEEDS if bronze.has(feed.name)]
    return dict(run_concurrently(warehouse.spark, reload_feed, available_feeds))


def load_run(
    warehouse: Warehouse, run_id: str, feeds: Sequence[Feed] = FEEDS
) -> dict[str, int]:
    """Load one run's bronze rows into the raw tables as a separate batch.

    Reloading the run overwrites that batch. Tables that already have the run's rows from a full
    reload or an append are skipped, as are orders from a withdrawn run.
    """

    def load_feed(feed: Feed) -> tuple[str, int]:
        table = warehouse.raw(feed.raw_table)
        table.recover()
        other_batches_df = table.read_with_batch().filter(
            ~col("batch").eqNullSafe(run_id)
        )
        if not other_batches_df.filter(col("pipeline_run_id") == run_id).isEmpty():
            return feed.raw_table, 0
        bronze_df = _exclude_withdrawn_runs(
            warehouse, feed, feed.landed(warehouse, run_id)
        )
        return feed.raw_table, table.batch(run_id).replace(bronze_df)

    return dict(run_concurrently(warehouse.spark, load_feed, feeds))


def append_landed_changes(warehouse: Warehouse, run_id: str) -> int:
    """Call ``append_new_changes`` on bronze orders, excluding loaded and withdrawn runs."""
    table = warehouse.raw("raw_orders")
    table.recover()
    current_batch = _batch_name(run_id, warehouse.watermarks.get("raw_orders"))
    other_batches_df = table.read_with_batch().filter(
        ~col("batch").eqNullSafe(current_batch)
    )
    loaded_runs_df = other_batches_df.select("pipeline_run_id").distinct()
    bronze_df = _exclude_withdrawn_runs(warehouse, ORDERS, ORDERS.landed(warehouse))
    new_changes_df = join_lookup(
        bronze_df, loaded_runs_df, "pipeline_run_id", "left_anti"
    )
    return append_new_changes(warehouse, new_changes_df, run_id)


def append_new_changes(warehouse: Warehouse, changes_df: DataFrame, run_id: str) -> int:
    """Append order changes newer than the ``raw_orders`` watermark, then advance the watermark.

    Returns the number of rows appended. The batch is named after the run ID and previous watermark,
    so a retry after a crash between the two steps overwrites the batch instead of duplicating it.
    """
    watermark = warehouse.watermarks.get("raw_orders")
    batch = warehouse.raw("raw_orders").batch(_batch_name(run_id, watermark))
    appended_count = batch.replace(changes_df.filter(changed_after(watermark)))
    if appended_count:
        warehouse.watermarks.set(
            "raw_orders", collect_utc_timestamp(batch.read(), F.max(change_time()))
        )
    return appended_count


def _batch_name(run_id: str, watermark: datetime | None) -> str:
    start = (
        "start"
        if watermark is None
        else f"{watermark.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
    )
    return f"{run_id}-from-{start}"


def _exclude_withdrawn_runs(
    warehouse: Warehouse, feed: Feed, df: DataFrame
) -> DataFrame:
    if feed is not ORDERS or not warehouse.withdrawn_runs.location.exists():
        return df
    return join_lookup(
        df, warehouse.withdrawn_runs.read(), "pipeline_run_id", "left_anti"
    )
