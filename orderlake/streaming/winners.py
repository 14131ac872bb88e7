"""State store that tracks the latest version of each order across micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.models.staging import get_latest_versions
from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import RAW_TABLES
from orderlake.scratch import written_once

_VERSION_SCHEMA = RAW_TABLES["raw_orders"]

_PARTS_PER_FOLD = 16

# State files belong to the stream's checkpoint. The prefix distinguishes them from table data files.
_STATE_WRITE_OPTIONS = {"mapreduce.output.basename": "state"}


@dataclass(frozen=True)
class LatestVersionStore:
    """Stores each order's latest version, including deletes, in Parquet directories under ``path``.

    Each batch adds one part and never modifies the parts it reads, so a replayed batch sees
    exactly the same state as its first attempt.
    """

    spark: SparkSession
    path: str

    @contextmanager
    def before(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the latest version stored by earlier batches for each order in ``batch``."""
        if batch_id == 0:
            yield create_small_dataframe(self.spark, [], _VERSION_SCHEMA)
            return
        min_id, max_id = batch.agg(F.min("order_id"), F.max("order_id")).first()
        stored = self._read(_get_part_names(batch_id)).filter(
            col("order_id").between(min_id, max_id)
        )
        # Join on IDs alone first to avoid shuffling full rows when few stored orders match.
        incoming_ids = batch.select("order_id").distinct()
        matched_ids = stored.select("order_id").join(
            incoming_ids, "order_id", "left_semi"
        )
        with written_once(self.spark, matched_ids) as (materialized_ids,):
            versions = stored.join(materialized_ids, "order_id", "left_semi")
            with written_once(self.spark, get_latest_versions(versions)) as (previous,):
                yield previous

    def add(self, versions: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the latest versions, given a batch unioned with its ``before`` rows."""
        batch_part = f"1-{batch_id % _PARTS_PER_FOLD}"
        self._write(batch_part, versions)
        current_parts = _get_part_names(batch_id) | {batch_part}
        target_parts = _get_part_names(batch_id + 1)
        for compacted_part in target_parts - current_parts:
            self._write(compacted_part, self._read(current_parts - target_parts))
        return self._read({batch_part})

    def _read(self, parts: set[str]) -> DataFrame:
        # Unlike a table that was never written, a missing part must fail the batch.
        paths = [f"{self.path}/{part}" for part in sorted(parts)]
        return self.spark.read.schema(_VERSION_SCHEMA).parquet(*paths)

    def _write(self, part: str, versions: DataFrame) -> None:
        writer = (
            get_latest_versions(versions)
            .write.mode("overwrite")
            .options(**_STATE_WRITE_OPTIONS)
        )
        writer.parquet(f"{self.path}/{part}")


def _get_part_names(batches: int) -> set[str]:
    """Return the parts covering the given number of batches, named ``<batch count>-<slot>``.

    Compaction is size-tiered: a full tier of equal-sized parts is merged into one larger part and
    its directories are reused. Even a stream that runs for years reads only a few dozen parts.
    """
    names, part_size = set(), 1
    while batches:
        batches, part_count = divmod(batches, _PARTS_PER_FOLD)
        names |= {f"{part_size}-{slot}" for slot in range(part_count)}
        part_size *= _PARTS_PER_FOLD
    return names
