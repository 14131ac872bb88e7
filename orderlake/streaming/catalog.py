"""Maintain the current product catalog from supplier files as they arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from orderlake.operators.latest import latest_per_key
from orderlake.plans.ingest import Ingestion
from orderlake.schemas import BRONZE_CATALOG, LONG, SUPPLIER_COLUMNS
from orderlake.scratch import written_once
from orderlake.sources.csv_text import parse_lines
from orderlake.sources.drops import read_file_chunks
from orderlake.sources.files import HadoopPath
from orderlake.sources.tables import PartitionedTable
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.feed import make_batch_run
from orderlake.validation.feeds import CATALOG

CATALOG_BUCKETS = 128
_CURRENT_CATALOG_SCHEMA = StructType(
    [BRONZE_CATALOG[name] for name in (*SUPPLIER_COLUMNS, "source_file")]
    + [StructField("bucket", LONG)]
)


def get_current_catalog_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the ``maintain_catalog`` target: one row per product, hash-bucketed by product id."""
    path = f"{warehouse.root}/streams/current_catalog"
    return PartitionedTable(
        warehouse.spark, path, _CURRENT_CATALOG_SCHEMA, "bucket", ("product_id",)
    )


def maintain_catalog(
    files_df: DataFrame,
    warehouse: Warehouse,
    name: str = "drop-stream",
    now: datetime | None = None,
    buckets: int = CATALOG_BUCKETS,
) -> DataStreamWriter:
    """Land or quarantine the rows of each new file, and upsert the valid ones into the catalog.

    File names sort by date, so each product keeps the row whose file name sorts last. Existing rows
    are deduplicated with the new ones, so a late-arriving old file cannot overwrite newer data.
    Only changed buckets are rewritten. The bucket count is fixed when the catalog is created.
    """
    catalog = get_current_catalog_table(warehouse)
    bucket_count_file = HadoopPath(
        warehouse.spark, f"{warehouse.root}/metadata/catalog_buckets"
    )
    if not bucket_count_file.exists():
        bucket_count_file.write_text(str(buckets))
    if bucket_count_file.read_text() != str(buckets):
        raise ValueError(
            f"the catalog has {bucket_count_file.read_text()} buckets, not {buckets}"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = make_batch_run(name, batch_id, now)
        with written_once(warehouse.spark, parse_lines(read_file_chunks(batch_df))) as (
            parsed_df,
        ):
            Ingestion(warehouse, run).land(CATALOG, parsed_df)
        bucket = pmod(xxhash64("product_id"), buckets)
        valid_df = CATALOG.landed(warehouse, run.run_id).withColumn("bucket", bucket)
        affected_buckets = catalog.partitions_of(valid_df)
        catalog.recover()
        existing_df = catalog.read_partitions(affected_buckets).join(
            valid_df, "product_id", "left_semi"
        )
        candidates_df = existing_df.unionByName(valid_df.drop("pipeline_run_id"))
        latest_df = latest_per_key(
            candidates_df, ["product_id"], ["source_file", *SUPPLIER_COLUMNS]
        )
        catalog.merge(latest_df, key="product_id", partitions=affected_buckets)

    return files_df.writeStream.foreachBatch(upsert_batch)
