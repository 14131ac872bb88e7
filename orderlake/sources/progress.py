"""Incremental load state persisted between runs: processed files and high-water marks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from orderlake.operators.frames import collect_utc_timestamp, create_small_dataframe
from orderlake.operators.latest import latest_per_key
from orderlake.schemas import TIMESTAMP, LONG, STRING, WATERMARKS, schema
from orderlake.sources.tables import Table


@dataclass(frozen=True)
class FileManifest:
    """A record of which supplier files have been ingested, and by which run."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        return self._table.read()

    def unprocessed(self, files_df: DataFrame, run_id: str) -> DataFrame:
        """Return the files that no other run has recorded as processed."""
        processed_df = self.read().filter(col("pipeline_run_id") != run_id)
        return files_df.join(processed_df, "file_name", "left_anti")

    def record(self, files_df: DataFrame, run_id: str) -> None:
        """Mark a run's files as processed. Call this only after their rows have landed."""
        self._table.batch(run_id).replace(
            files_df.withColumn("pipeline_run_id", lit(run_id))
        )

    def has_recorded(self, run_id: str) -> bool:
        return self._table.batch(run_id).is_complete()

    @property
    def _table(self) -> Table:
        return Table(
            self.spark, self.path, schema(file_name=STRING, pipeline_run_id=STRING)
        )


@dataclass(frozen=True)
class Watermarks:
    """Per-table watermarks: the change timestamp up to which each table is considered loaded.

    Each update is appended as a new revision. The log is append-only, so a crash cannot lose the
    watermarks of other tables.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the current watermark of every table that has one."""
        latest_df = latest_per_key(
            self._log.read(), ["table_name"], ["revision", "last_loaded_at"]
        )
        return latest_df.select(*WATERMARKS.names)

    def get(self, table_name: str) -> datetime | None:
        """Return a table's watermark, or None if it has never been loaded."""
        watermark_df = self.read().filter(col("table_name") == table_name)
        return collect_utc_timestamp(watermark_df, F.max("last_loaded_at"))

    def set(self, table_name: str, watermark: datetime) -> None:
        """Set a table's watermark. An earlier value makes the next load reprocess from there."""
        self.upsert(
            create_small_dataframe(self.spark, [(table_name, watermark)], WATERMARKS)
        )

    def upsert(self, watermarks_df: DataFrame) -> None:
        """Upsert the watermarks of the given tables, leaving the others unchanged."""
        revision = self._log.read().agg(zeroifnull(F.max("revision")) + 1).first()[0]
        self._log.append(
            watermarks_df.withColumn("revision", lit(revision).cast("long"))
        )

    @property
    def _log(self) -> Table:
        log_schema = schema(table_name=STRING, last_loaded_at=TIMESTAMP, revision=LONG)
        return Table(self.spark, self.path, log_schema)
