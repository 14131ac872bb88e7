"""Warehouse refresh: stage the data, run quality gates, write the marts, then run assertions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from orderlake.models.star import STAGING_MODELS, Models
from orderlake.plans.fact_loads import load_new_days
from orderlake.quality.assertions import (
    AssertionReport,
    AssertionResult,
    DataAssertionError,
    run_assertions,
)
from orderlake.quality.gates import (
    QualityGate,
    GateReport,
    GateResult,
    QualityGateError,
    run_gates,
    build_standard_gates,
)
from orderlake.session import run_concurrently
from orderlake.settings import DEFAULT_THRESHOLDS, Thresholds
from orderlake.sources.warehouse import MARTS, Warehouse

SHARED_STAGING_MODELS = ("stg_orders", "stg_customers", "stg_exchange_rates")


@dataclass(frozen=True)
class RefreshReport:
    """Quality check results for a refresh. ``assertions`` is ``None`` if a gate blocked it."""

    gates: GateReport
    assertions: AssertionReport | None

    @property
    def checks(self) -> list[GateResult | AssertionResult]:
        return [
            *self.gates.results,
            *(self.assertions.results if self.assertions else ()),
        ]


class RefreshError(Exception):
    """Raised when a quality gate blocks a refresh or the refreshed data fails an assertion."""

    def __init__(self, reason: Exception, report: RefreshReport) -> None:
        super().__init__(str(reason))
        self.report = report


def refresh(
    warehouse: Warehouse,
    models: Models,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    *,
    gates: Sequence[QualityGate] | None = None,
    full_refresh: bool = False,
) -> RefreshReport:
    """Refresh the marts up to the as-of date of ``models``, or raise ``RefreshError``.

    Only that day's orders are staged for the quality gates. If a critical gate fails, historical
    data is not staged and no mart is written; the next successful refresh catches up. Otherwise the
    dimensions are rebuilt and the fact table is loaded incrementally, or rebuilt if
    ``full_refresh`` is set. Assertions then run on the written data; a failed assertion fails the
    refresh but does not roll it back. ``gates`` overrides the standard gates.
    """
    models.publish(*STAGING_MODELS)
    gates = build_standard_gates(thresholds) if gates is None else gates
    gate_report = run_gates(models.since(models.as_of).stg_orders, models.as_of, gates)
    assertion_report = None
    try:
        gate_report.enforce()
        with models.materialized(*SHARED_STAGING_MODELS) as staged_models:
            write_marts(warehouse, staged_models, full_refresh)
            assertion_report = run_assertions(
                warehouse.spark, with_stored_marts(staged_models, warehouse)
            )
        assertion_report.enforce()
    except (QualityGateError, DataAssertionError) as error:
        raise RefreshError(
            error, RefreshReport(gate_report, assertion_report)
        ) from error
    return RefreshReport(gate_report, assertion_report)


def with_stored_marts(models: Models, warehouse: Warehouse) -> Models:
    """Return ``models`` with the marts replaced by the tables currently stored in the warehouse."""
    return models.using({name: warehouse.mart(name).read() for name in MARTS})


def write_marts(warehouse: Warehouse, models: Models, full_refresh: bool) -> None:
    """Concurrently rebuild the dimensions and run a full or incremental fact table load."""
    mart_dfs = {name: models[name] for name in MARTS}

    def write_mart(name: str) -> None:
        if name == "fact_orders" and not full_refresh:
            load_new_days(warehouse.fact, models)
        else:
            warehouse.mart(name).replace(mart_dfs[name])

    run_concurrently(warehouse.spark, write_mart, mart_dfs)
    warehouse.note_refresh(models.as_of)
