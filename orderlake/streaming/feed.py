"""Streaming jobs on the order feed: ingestion, deduplication and hourly reject monitoring."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp, window
from pyspark.sql.streaming import DataStreamWriter

from orderlake.functions.dates import utc_day
from orderlake.models.changes import change_time, operation
from orderlake.plans.ingest import Ingestion
from orderlake.schemas import DAY, DOUBLE, BOOLEAN, TIMESTAMP, LONG, STRING, schema
from orderlake.scratch import written_once
from orderlake.settings import DEFAULT_THRESHOLDS, Run, Thresholds
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.sources.warehouse import Warehouse
from orderlake.validation.contract import is_valid
from orderlake.validation.feeds import ORDERS

_CHANGE_FIELDS = dict(
    order_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    quantity=LONG,
    unit_price_local=DOUBLE,
    currency_code=STRING,
    store_key=STRING,
    order_date=TIMESTAMP,
    change_time=TIMESTAMP,
    cdc_operation=STRING,
)
_HOURLY_REJECTS_SCHEMA = schema(
    hour_start=TIMESTAMP,
    records=LONG,
    quarantined=LONG,
    quarantine_rate=DOUBLE,
    alert=BOOLEAN,
)


def make_batch_run(stream_name: str, batch_id: int, now: datetime | None) -> Run:
    """Create the ``Run`` for a micro-batch. A replayed batch gets the same run ID."""
    return Run(f"{stream_name}-{batch_id:08d}", now or datetime.now(UTC))


def land_orders(
    records: DataFrame,
    warehouse: Warehouse,
    name: str = "order-stream",
    now: datetime | None = None,
) -> DataStreamWriter:
    """Write each order record to the bronze or quarantine zone, partitioned by received date.

    ``name`` prefixes the run IDs, so a stream restarted with a new checkpoint needs a new name.
    ``now`` is the reference time for validating order dates and defaults to the current time.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingestion = Ingestion(warehouse, make_batch_run(name, batch_id, now))
        ingestion.land(ORDERS, batch, load_day=utc_day("raw_record.received_at"))

    return records.writeStream.foreachBatch(ingest_batch)


def get_distinct_changes_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the output table of ``deduplicate_changes``, partitioned by change date."""
    path = f"{warehouse.root}/streams/order_changes"
    table_schema = schema(**_CHANGE_FIELDS, change_day=DAY, batch=LONG)
    return PartitionedTable(warehouse.spark, path, table_schema, "change_day")


def deduplicate_changes(
    records: DataFrame, warehouse: Warehouse, now: datetime | None = None
) -> DataStreamWriter:
    """Append each valid order change exactly once, even if it is redelivered or arrives late.

    Without a watermark, ``dropDuplicates`` would keep every change in its state indefinitely, and
    would shuffle all duplicates of a change to one task. Instead, the output table serves as the
    state: each batch is deduplicated and anti-joined against only the matching date partitions.
    """
    table = get_distinct_changes_table(warehouse)

    def append_new_changes(batch: DataFrame, batch_id: int) -> None:
        changes = (
            ORDERS.judge(batch, now or datetime.now(UTC))
            .rows.filter(is_valid())
            .withColumns({"change_time": change_time(), "cdc_operation": operation()})
            .select(*_CHANGE_FIELDS, utc_day("change_time").alias("change_day"))
        )
        with written_once(warehouse.spark, changes.distinct()) as (incoming,):
            partition_rows = table.read_partitions(table.partitions_of(incoming))
            existing = partition_rows.filter(col("batch") != batch_id)
            table.append_batch(
                incoming.join(existing, list(_CHANGE_FIELDS), "left_anti"), batch_id
            )

    return records.writeStream.foreachBatch(append_new_changes)


def get_hourly_rejects_table(warehouse: Warehouse) -> Table:
    """Return the output table of ``watch_rejects``."""
    return warehouse.table("streams/hourly_rejects", _HOURLY_REJECTS_SCHEMA)


def watch_rejects(
    records: DataFrame,
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Count order records and rejects per arrival hour, and flag hours above the reject threshold.

    The state and the table hold only one row per hour (under 9,000 a year), so each batch
    overwrites the whole table.
    """
    validated = ORDERS.judge(records, now or current_timestamp()).rows
    hourly_counts = (
        validated.select("raw_record.received_at", is_valid().alias("is_valid"))
        .groupBy(window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("records"), count_if(~col("is_valid")).alias("quarantined")
        )
        .withColumn("quarantine_rate", col("quarantined") / col("records"))
        .withColumn("alert", col("quarantined") > thresholds.hourly_rejects)
    )

    def write_counts(counts: DataFrame, batch_id: int) -> None:
        get_hourly_rejects_table(warehouse).replace(counts)

    return hourly_counts.writeStream.outputMode("complete").foreachBatch(write_counts)
