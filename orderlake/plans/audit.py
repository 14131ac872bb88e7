"""Audit logging for running, successful and failed pipeline runs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.operators.frames import create_small_dataframe
from orderlake.operators.latest import latest_per_key
from orderlake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema
from orderlake.settings import Run
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass
class RunCounts:
    """Record and quality check counters, updated by the job as it runs."""

    records_extracted: int = 0
    records_validated: int = 0
    records_quarantined: int = 0
    records_loaded: int = 0
    quality_checks_passed: int = 0
    quality_checks_failed: int = 0


PIPELINE_RUNS_SCHEMA = schema(
    run_id=STRING,
    dag_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    status=STRING,
    **{field.name: LONG for field in fields(RunCounts)},
    duration_seconds=DOUBLE,
)


@dataclass(frozen=True)
class AuditTable:
    """Run start and end records. Both tables are append-only, so a crash cannot lose a row."""

    started: Table
    ended: Table

    def read(self) -> DataFrame:
        """Return one row per run attempt: its final record, or its RUNNING record if unfinished."""
        ended = self.ended.read()
        running = self.started.read().join(ended, ["run_id", "start_time"], "left_anti")
        return ended.unionByName(running)

    def adopt(self, runs: DataFrame) -> None:
        """Import historical run records. Missing counts are left null."""
        df = runs.to(PIPELINE_RUNS_SCHEMA)
        is_running = col("status").eqNullSafe("RUNNING")
        self.started.append(df.filter(is_running))
        self.ended.append(df.filter(~is_running))


def get_audit_table(warehouse: Warehouse) -> AuditTable:
    """Return the warehouse's audit table."""
    paths = ("metadata/pipeline_starts", "metadata/pipeline_runs")
    return AuditTable(*(warehouse.table(path, PIPELINE_RUNS_SCHEMA) for path in paths))


def get_latest_attempts(warehouse: Warehouse) -> DataFrame:
    """Return the latest attempt per run, so a run whose retry succeeded counts as a success."""
    return latest_per_key(get_audit_table(warehouse).read(), ["run_id"], ["start_time"])


@contextmanager
def audited(warehouse: Warehouse, run: Run) -> Iterator[RunCounts]:
    """Record a run as RUNNING on entry and record its final status on exit. Exceptions propagate.

    A run that is killed or interrupted stays RUNNING. Audit write failures are only logged, so
    they cannot fail an otherwise successful run.
    """
    audit_table = get_audit_table(warehouse)
    counts = RunCounts()
    start = datetime.now(UTC)

    def log_status(table: Table, status: str, end: datetime | None = None) -> None:
        duration_seconds = end and (end - start).total_seconds()
        row = (
            run.run_id,
            run.schedule,
            start,
            end,
            status,
            *astuple(counts),
            duration_seconds,
        )
        logger.info("run %s: %s, %s", run.run_id, status, counts)
        try:
            table.append(
                create_small_dataframe(warehouse.spark, [row], PIPELINE_RUNS_SCHEMA)
            )
        except Exception:
            logger.exception(
                "run %s could not be written to the audit table", run.run_id
            )

    log_status(audit_table.started, "RUNNING")
    try:
        yield counts
    except Exception:
        log_status(audit_table.ended, "FAILED", max(start, datetime.now(UTC)))
        raise
    log_status(audit_table.ended, "SUCCESS", max(start, datetime.now(UTC)))
