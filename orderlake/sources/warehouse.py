"""The folder layout of a warehouse."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import DIMENSIONS, FACT_ORDERS, RAW_TABLES
from orderlake.scratch import new_scratch_path
from orderlake.session import apply_defaults
from orderlake.sources.files import validate_folder_name
from orderlake.sources.progress import FileManifest, Watermarks
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.sources.zones import Zone

MARTS = ("fact_orders", *DIMENSIONS)


@dataclass(frozen=True)
class Warehouse:
    """All zones, tables and job metadata, under one root path on shared storage."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @property
    def bronze(self) -> Zone:
        return Zone(self.spark, f"{self.root}/bronze")

    @property
    def quarantine(self) -> Zone:
        return Zone(self.spark, f"{self.root}/quarantine")

    @property
    def manifest(self) -> FileManifest:
        return FileManifest(self.spark, f"{self.root}/metadata/file_manifest")

    @property
    def watermarks(self) -> Watermarks:
        return Watermarks(self.spark, f"{self.root}/metadata/etl_watermarks")

    @property
    def file_headers(self) -> Table:
        """The expected columns missing from each supplier file that a run has read."""
        return self.table("metadata/file_headers", schemas.FILE_HEADERS)

    @property
    def refresh_days(self) -> Table:
        """The as-of date of each mart refresh. Published views use the latest entry."""
        return self.table("metadata/refresh_days", schemas.REFRESH_DAYS)

    def note_refresh(self, as_of: date) -> None:
        refresh_df = create_small_dataframe(
            self.spark, [(as_of, datetime.now(UTC))], schemas.REFRESH_DAYS
        )
        self.refresh_days.append(refresh_df)

    @property
    def withdrawn_runs(self) -> Table:
        """Incomplete runs whose orders were rolled back and are never reloaded."""
        return self.table("withdrawn/runs", schemas.WITHDRAWN_RUNS)

    @property
    def withdrawn_orders(self) -> Table:
        """The raw order rows of the ``withdrawn_runs``."""
        return self.table("withdrawn/raw_orders", RAW_TABLES["raw_orders"])

    @property
    def fact(self) -> PartitionedTable:
        """The order fact table, partitioned by date and sorted so store filters skip row groups."""
        return PartitionedTable(
            self.spark,
            f"{self.root}/marts/fact_orders",
            FACT_ORDERS,
            partition_by="order_date",
            cluster_by=("store_key", "product_id"),
        )

    def table(self, relative_path: str, schema: StructType) -> Table:
        return Table(self.spark, f"{self.root}/{relative_path}", schema)

    def raw(self, name: str) -> Table:
        return self.table(f"raw/{name}", RAW_TABLES[name])

    def read_raw(self, name: str) -> DataFrame:
        return self.raw(name).read()

    def mart(self, name: str) -> Table | PartitionedTable:
        return (
            self.fact
            if name == "fact_orders"
            else self.table(f"marts/{name}", DIMENSIONS[name])
        )

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/metadata/streams/{validate_folder_name(name)}"
