"""A persistent set of line hashes, stored as LSM-style levels of sorted runs.

Each batch adds one run at level 0. Once a level has ``fanout`` runs, they are compacted into one
run at the next level, so a batch is joined against only a logarithmic number of runs. All runs are
bucketed and sorted by hash, so the join shuffles only the incoming batch.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.frames import union_all
from orderlake.sources.files import HadoopPath

_RUN_FOLDER_PATTERN = re.compile(
    r"(.*/level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+)/_SUCCESS"
)


@dataclass(frozen=True)
class SortedRun:
    """A run containing the hashes first seen in batches ``first`` through ``last``."""

    path: str
    level: int
    first: int
    last: int
    buckets: int

    def replaces(self, other: SortedRun) -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


@dataclass(frozen=True)
class LineIndex:
    """A single-writer index from each ``line_hash`` seen so far to the ``doc`` that owns the line.

    All metadata is encoded in directory names, so another session can resume where this one
    stopped. Partially written runs are ignored.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        committed = self._written()
        return [
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        ]

    def superseded(self) -> list[SortedRun]:
        """Return runs replaced by compaction. Their directories can be deleted between batches."""
        active_runs = self.runs()
        return [run for run in self._written() if run not in active_runs]

    def owners(self, batch_id: int | None = None) -> DataFrame:
        """Return the entries of all active runs, or only of the run containing ``batch_id``."""
        runs = [
            run
            for run in self.runs()
            if batch_id is None or run.first <= batch_id <= run.last
        ]
        if not runs:
            raise ValueError(f"{self.folder} holds no such batch")
        return union_all(map(self._read, runs))

    def add(self, batch_id: int, entries: DataFrame) -> None:
        """Insert the entries (one per hash) not yet in the index. Re-adding a batch is a no-op."""
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(f"the next batch is {next_batch_id}, not {batch_id}")
        if batch_id == next_batch_id:
            self.compact()
            self._write(self.unseen(entries), 0, batch_id, batch_id)

    def unseen(self, entries: DataFrame) -> DataFrame:
        """Return the entries not yet indexed, using a sort-merge anti join against each run."""
        entries = entries.repartition(self.buckets, "line_hash")
        for run in self.runs():
            entries = entries.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return entries

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        level = 0
        while runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in runs if run.level == level]
            level += 1
            if len(level_runs) >= self.fanout:
                merged = union_all(map(self._read, level_runs)).repartition(
                    self.buckets, "line_hash"
                )
                self._write(merged, level, level_runs[0].first, level_runs[-1].last)

    def _written(self) -> list[SortedRun]:
        markers = HadoopPath(self.spark, self.folder).glob("level*/_SUCCESS")
        matches = filter(
            None, (_RUN_FOLDER_PATTERN.fullmatch(marker.path) for marker in markers)
        )
        runs = [SortedRun(match[1], *map(int, match.groups()[1:])) for match in matches]
        return sorted(runs, key=lambda run: run.first)

    def _write(self, entries: DataFrame, level: int, first: int, last: int) -> None:
        run_name = f"level{level}-batches{first}to{last}-buckets{self.buckets}-{uuid.uuid4().hex}"
        run_dir = HadoopPath(self.spark, self.folder) / run_name
        writer = entries.select("line_hash", "doc").write.bucketBy(
            self.buckets, "line_hash"
        )
        with self._table_name() as table:
            writer.sortBy("line_hash").saveAsTable(
                table, "parquet", path=run_dir.qualified()
            )

    def _read(self, run: SortedRun) -> DataFrame:
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc BIGINT) USING parquet"
                f" CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
                " LOCATION {path}",
                path=run.path,
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only supports bucketing through the catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
