"""Parquet tables with an explicit schema. Each table expects one writer at a time.

Spark clears a folder before overwriting it, so new data for an existing table is first written to
a staging folder and then swapped in. A failed rebuild leaves the previous data intact, and an
interrupted swap is completed from the staged copy.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, nullif, regexp_extract
from pyspark.sql.types import StructType

from orderlake.operators.frames import cached, create_small_dataframe
from orderlake.session import invalidate_table_listings
from orderlake.sources.files import HadoopPath, validate_folder_name

logger = logging.getLogger(__name__)

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class _ParquetFolder(ABC):
    spark: SparkSession
    path: str
    schema: StructType

    @property
    def location(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return (self.location / "_SUCCESS").exists()

    def read(self) -> DataFrame:
        """Read the table. A table that was never written is empty; missing columns are null."""
        if not self.location.exists():
            return create_small_dataframe(self.spark, [], self.schema)
        return self._reader().parquet(self.path).select(*self.schema.names)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table and return the row count. ``rows`` may be derived from the table."""
        if self.location.exists() or self._unfinished_swap():
            return self._save_and_swap(rows, partitions=None)
        return self._install(rows, partitions=None)

    def recover(self) -> None:
        """Complete any interrupted swap. Call this before relying on the table's contents."""
        if swap := self._unfinished_swap():
            self._swap(**swap)
            logger.warning(
                "%s was restored from %s, which can now go", self.path, swap["copy"]
            )

    @abstractmethod
    def _install(self, rows: DataFrame, partitions: Sequence[str] | None) -> int:
        """Overwrite the given partitions, or the whole table if ``partitions`` is None."""

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema)

    @property
    def _pending(self) -> HadoopPath:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return HadoopPath(self.spark, f"{parent or '.'}/_pending/{name}")

    def _unfinished_swap(self) -> dict | None:
        swap_marker = self._pending / "swap.json"
        return (
            json.loads(swap_marker.read_text() or "null")
            if swap_marker.exists()
            else None
        )

    def _save_and_swap(
        self,
        rows: DataFrame,
        partitions: Sequence[str] | None,
        unsaved: DataFrame | None = None,
    ) -> int:
        swap = {}
        with self._pending.working_folder(
            keep_on_error=lambda: bool(swap)
        ) as staging_dir:
            rows.select(*self.schema.names).write.mode("append").parquet(
                staging_dir.path
            )
            swap.update(copy=staging_dir.path, partitions=partitions)
            (self._pending / "swap.json").write_text(json.dumps(swap))
            return self._swap(**swap, unsaved=unsaved)

    def _swap(
        self,
        copy: str,
        partitions: Sequence[str] | None,
        unsaved: DataFrame | None = None,
    ) -> int:
        rows = self._reader().parquet(copy)
        row_count = self._install(
            rows if unsaved is None else rows.unionByName(unsaved), partitions
        )
        (self._pending / "swap.json").write_text()
        return row_count


@dataclass(frozen=True)
class Table(_ParquetFolder):
    """A table that supports overwrite and append. Writes return the number of rows written."""

    def append(self, rows: DataFrame) -> int:
        self.recover()
        return self._write(rows, "append")

    def batch(self, name: str) -> Table:
        """Return a named batch of the table. Replacing it acts as an idempotent append."""
        return Table(
            self.spark, f"{self.path}/batch={validate_folder_name(name)}", self.schema
        )

    def read_with_batch(self) -> DataFrame:
        """Read the table with each row's ``batch`` name, which is null for unbatched rows."""
        if not self.location.exists():
            return self.read().withColumn("batch", lit(None).cast("string"))
        batch_name = regexp_extract("_metadata.file_path", "/batch=([^/]+)/[^/]+$", 1)
        return self.read().withColumn("batch", nullif(batch_name, lit("")))

    def recover(self) -> None:
        super().recover()
        for swap_marker in self.location.glob(
            "_pending/batch=*/swap.json", non_empty=True
        ):
            self.batch(swap_marker.path.split("/")[-2].removeprefix("batch=")).recover()

    def _reader(self) -> DataFrameReader:
        return super()._reader().option("recursiveFileLookup", True)

    def _install(self, rows: DataFrame, partitions: None) -> int:
        return self._write(rows, "overwrite")

    def _write(self, rows: DataFrame, mode: str) -> int:
        observation = Observation()
        observed_df = rows.select(*self.schema.names).observe(
            observation, count("*").alias("rows")
        )
        observed_df.write.mode(mode).options(**_SUCCESS_MARKER_OPTIONS).parquet(
            self.path
        )
        invalidate_table_listings(self.spark)
        return observation.get["rows"]


@dataclass(frozen=True)
class PartitionedTable(_ParquetFolder):
    """A table that is updated in place by rewriting only the partitions that change.

    ``partition_by`` must be a non-null date or integer column. Partitions are identified by its
    value as a string.
    """

    partition_by: str
    cluster_by: tuple[str, ...] = ()

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows`` as sorted strings."""
        partitions_df = rows.select(col(self.partition_by).cast("string")).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_glob = (
            self.location / f"{self.partition_by}={{{','.join(partitions)}}}"
        )
        if not partitions or not partition_glob.has_match():
            return create_small_dataframe(self.spark, [], self.schema)
        reader = self._reader().option("basePath", self.path)
        return reader.parquet(partition_glob.path).select(*self.schema.names)

    def last_partition(self) -> str | None:
        """Return the non-empty partition whose name sorts last, or None if there is none."""
        for folder in self.location.last_names_first(f"{self.partition_by}=*"):
            partition_value = folder.partition("=")[2]
            if not self.read_partitions([partition_value]).isEmpty():
                return partition_value
        return None

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch to an append-only table that has a ``batch`` column."""
        self._write(rows.withColumn("batch", lit(batch_id)), "dynamic", "batch")

    def replace_partitions(self, rows: DataFrame, partitions: Sequence[str]) -> int:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
        metrics = self._write(rows, "dynamic")
        for partition in set(partitions) - set(metrics["partitions"]):
            partition_dir = self.location / f"{self.partition_by}={partition}"
            if partition_dir.exists():
                empty_df = create_small_dataframe(self.spark, [], self.schema).drop(
                    self.partition_by
                )
                empty_df.write.mode("overwrite").parquet(partition_dir.path)
        return metrics["rows"]

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Sequence[str],
        unsaved: DataFrame | None = None,
    ) -> None:
        """Like ``replace_partitions``, but stage ``rows`` so they can derive from those partitions.

        ``unsaved`` rows from another source skip staging, so ``recover`` cannot restore them.
        """
        if partitions:
            self._save_and_swap(rows, partitions, unsaved)

    def merge(
        self,
        rows: DataFrame,
        key: str,
        deletes: DataFrame | None = None,
        partitions: Sequence[str] | None = None,
        replayable: bool = False,
    ) -> None:
        """Upsert ``rows`` by ``key`` and delete the existing rows whose keys are in ``deletes``.

        A row may move between partitions. Existing rows are located by scanning the key column,
        unless the caller lists all ``partitions`` that may contain them. Only partitions whose
        content changes are rewritten, so repeating a merge is a no-op.

        Set ``replayable`` only if ``rows`` are read from files outside the table and a failed merge
        is retried before any other runs, as when a stream replays a micro-batch. The rows are then
        written once, without caching or staging.
        """
        self.recover()
        if not self.location.exists():
            self.replace(rows)
            return
        rows = rows.select(*self.schema.names)
        keys_df = (
            rows.select(key)
            if deletes is None
            else rows.select(key).union(deletes.select(key))
        )
        with nullcontext() if replayable else cached(rows):
            if partitions is None:
                candidates_df = self._within_range(keys_df, key)
            else:
                candidates_df = self.read_partitions(partitions)
            changed_partitions = self._differing_partitions(
                candidates_df.join(keys_df, key, "left_semi"), rows
            )
            if not changed_partitions:
                return
            retained_df = self.read_partitions(changed_partitions).join(
                keys_df, key, "left_anti"
            )
            upserts_df = rows.filter(col(self.partition_by).isin(changed_partitions))
            if replayable:
                self.rewrite_partitions(
                    retained_df, changed_partitions, unsaved=upserts_df
                )
            else:
                self.rewrite_partitions(
                    retained_df.unionByName(upserts_df), changed_partitions
                )

    def _differing_partitions(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the partitions that differ, comparing full rows only where row counts match."""
        count_diff_df = _diff_row_counts(
            old_df.select(self.partition_by), new_df.select(self.partition_by)
        )
        deltas = count_diff_df.select(
            col(self.partition_by).cast("string"), "_balance"
        ).collect()
        changed_partitions = [partition for partition, delta in deltas if delta]
        if same_count_partitions := [
            partition for partition, delta in deltas if not delta
        ]:
            has_same_count = col(self.partition_by).isin(same_count_partitions)
            row_diff_df = _diff_row_counts(
                old_df.filter(has_same_count), new_df.filter(has_same_count)
            )
            changed_partitions += self.partitions_of(
                row_diff_df.filter(col("_balance") != 0)
            )
        return sorted(changed_partitions)

    def _within_range(self, keys_df: DataFrame, key: str) -> DataFrame:
        # Keys tend to increase over time, so a range filter lets Parquet skip most historical data.
        min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
        return self.read().filter(col(key).between(min_key, max_key))

    def _install(self, rows: DataFrame, partitions: Sequence[str] | None) -> int:
        if partitions is None:
            return self._write(rows, "static")["rows"]
        return self.replace_partitions(rows, partitions)

    def _write(
        self, rows: DataFrame, overwrite_mode: str, *subpartition_columns: str
    ) -> dict:
        # Unlike a repartition, a rebalance splits a skewed partition across multiple write tasks.
        observation = Observation()
        (
            rows.select(*self.schema.names)
            .hint("rebalance", self.partition_by)
            .observe(
                observation,
                count("*").alias("rows"),
                collect_set(self.partition_by)
                .cast("array<string>")
                .alias("partitions"),
            )
            .sortWithinPartitions(self.partition_by, *self.cluster_by)
            .write.mode("overwrite")
            .options(partitionOverwriteMode=overwrite_mode, **_SUCCESS_MARKER_OPTIONS)
            .partitionBy(self.partition_by, *subpartition_columns)
            .parquet(self.path)
        )
        invalidate_table_listings(self.spark)
        return observation.get


def _diff_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row with ``_balance``, its new count minus its old count."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    return signed_df.groupBy(*new_df.columns).agg(F.sum("_sign").alias("_balance"))
