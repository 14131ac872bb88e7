"""The end-to-end daily pipeline, from ingestion to validated marts."""

from __future__ import annotations

from pyspark.sql.functions import col

from orderlake.models.star import Models
from orderlake.plans.audit import RunCounts, audited
from orderlake.plans.ingest import Inbox, Ingestion
from orderlake.plans.raw_loads import load_run
from orderlake.plans.refresh import RefreshError, RefreshReport, refresh
from orderlake.settings import (
    DEFAULT_CALENDAR,
    DEFAULT_THRESHOLDS,
    Calendar,
    Run,
    Thresholds,
)
from orderlake.sources.warehouse import Warehouse


def run_daily(
    warehouse: Warehouse,
    inbox: Inbox,
    run: Run,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    calendar: Calendar = DEFAULT_CALENDAR,
    full_refresh: bool = False,
) -> RefreshReport:
    """Ingest the sources, load the raw tables and refresh the marts as one audited run.

    A failed quality gate or assertion raises ``RefreshError`` and marks the run FAILED. Every step
    is idempotent, so a run interrupted at any point can be retried with the same ID, unless a
    recovery has since withdrawn it.
    """
    if (
        not warehouse.withdrawn_runs.read()
        .filter(col("pipeline_run_id") == run.run_id)
        .isEmpty()
    ):
        raise ValueError(
            f"run {run.run_id} was withdrawn; offer its records under a new id"
        )
    with audited(warehouse, run) as counts:
        Ingestion(warehouse, run).land_inbox(inbox, counts)
        load_run(warehouse, run.run_id)
        models = Models(warehouse.read_raw, run.day, calendar)
        try:
            report = refresh(warehouse, models, thresholds, full_refresh=full_refresh)
        except RefreshError as error:
            _count_checks(counts, error.report)
            raise
        _count_checks(counts, report)
        return report


def _count_checks(counts: RunCounts, report: RefreshReport) -> None:
    counts.quality_checks_passed = sum(check.passed for check in report.checks)
    counts.quality_checks_failed = len(report.checks) - counts.quality_checks_passed
