"""An exported snapshot of the warehouse's inputs: a folder with one Parquet table per input.

Each package's ``queries`` module runs its jobs against a snapshot. Snapshots are read-only;
job output is written to a new warehouse in the shared scratch space.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.scratch import new_scratch_path
from orderlake.session import apply_defaults
from orderlake.settings import Run
from orderlake.sources.drops import (
    CATALOG_PREFIX,
    DropFolder,
    read_file_chunks,
    unpack_files,
)

# Default run for query functions, timestamped at the end of the sample data.
SAMPLE_RUN = Run("run-1", datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC))

TABLES = {
    **schemas.RAW_TABLES,
    "order_feed": schemas.ORDER_FEED,
    "customer_feed": schemas.CUSTOMER_FEED,
    "fx_payloads": schemas.RATE_PAYLOADS,
    "supplier_files": schemas.SUPPLIER_FILES,
    "file_manifest": schemas.FILE_MANIFEST,
    "load_runs": schemas.LOAD_RUNS,
    "etl_watermarks": schemas.WATERMARKS,
    "country_regions": schemas.COUNTRY_REGIONS,
}


@dataclass(frozen=True)
class Snapshot:
    """A set of exported tables, each stored as a file or folder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_defaults(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def drop_folder(self, prefix: str = CATALOG_PREFIX) -> DropFolder:
        """Extract the archived supplier files matching ``prefix`` into a scratch drop folder."""
        folder = new_scratch_path(self.spark, "drops")
        return unpack_files(self.read("supplier_files"), folder, prefix)

    def supplier_texts(self) -> DataFrame:
        """Extract the supplier catalog files and read them back as text chunks."""
        return read_file_chunks(self.drop_folder().listing())
