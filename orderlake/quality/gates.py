"""Data quality gates that act as circuit breakers between staging and the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull

from orderlake.functions.dates import utc_day
from orderlake.functions.money import local_amount
from orderlake.operators.frames import cached
from orderlake.session import run_concurrently
from orderlake.settings import DEFAULT_THRESHOLDS, Thresholds

logger = logging.getLogger(__name__)


class Severity(StrEnum):
    """A critical failure blocks the refresh; a warning is only reported."""

    CRITICAL = "CRITICAL"
    WARNING = "WARNING"


@dataclass(frozen=True)
class QualityGate:
    """A check on one day's orders: ``measure`` computes a metric and ``passes`` validates it."""

    name: str
    measure: Callable[[DataFrame], DataFrame]
    passes: Callable[[float], bool]
    severity: Severity = Severity.CRITICAL


@dataclass(frozen=True)
class GateResult:
    """The result of a gate. ``result`` is None if the gate could not be evaluated."""

    name: str
    severity: Severity
    result: float | None
    passed: bool

    @property
    def status(self) -> str:
        return "PASS" if self.passed else "FAIL"


@dataclass(frozen=True)
class GateReport:
    """The results of all gates for one day."""

    day: date
    results: tuple[GateResult, ...]

    @property
    def critical_failures(self) -> list[str]:
        failed = (gate for gate in self.results if not gate.passed)
        return [gate.name for gate in failed if gate.severity == Severity.CRITICAL]

    def enforce(self) -> None:
        """Raise ``QualityGateError`` if any critical gate failed."""
        if self.critical_failures:
            raise QualityGateError(self)


class QualityGateError(Exception):
    """Raised when critical gates fail. Lists their names and exposes the full ``report``."""

    def __init__(self, report: GateReport) -> None:
        names = ", ".join(report.critical_failures)
        super().__init__(f"the orders of {report.day} failed critical gates: {names}")
        self.report = report


def build_standard_gates(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    severities: Mapping[str, Severity] | None = None,
) -> tuple[QualityGate, ...]:
    """Build the four daily refresh gates. ``severities`` overrides the defaults by gate name."""
    threshold = thresholds.null_customer_rate
    defaults = (
        QualityGate("orders_not_empty", _order_count, lambda count: count > 0),
        QualityGate(
            "null_customer_rate_below_threshold",
            _null_customer_rate,
            lambda rate: rate < threshold,
        ),
        QualityGate(
            "revenue_sanity_check", _total_local_revenue, lambda revenue: revenue > 0
        ),
        QualityGate(
            "duplicate_order_ids",
            _duplicate_order_id_count,
            lambda count: count == 0,
            Severity.WARNING,
        ),
    )
    gates = {gate.name: gate for gate in defaults}
    for name, severity in (severities or {}).items():
        gates[name] = replace(gates[name], severity=Severity(severity))
    return tuple(gates.values())


def run_gates(orders: DataFrame, day: date, gates: Sequence[QualityGate]) -> GateReport:
    """Run every gate on the orders placed on one UTC day.

    A null metric is treated as 0. A gate that raises is marked as failed and the others still run.
    """
    daily_orders = orders.filter(utc_day("order_date") == day)
    with cached(daily_orders):
        results = run_concurrently(
            orders.sparkSession, lambda gate: _run_gate(gate, daily_orders), gates
        )
    return GateReport(day, tuple(results))


def _run_gate(gate: QualityGate, orders: DataFrame) -> GateResult:
    try:
        metric = float(gate.measure(orders).first()[0] or 0)
        return GateResult(gate.name, gate.severity, metric, gate.passes(metric))
    except Exception:
        logger.exception("gate %s could not be evaluated", gate.name)
        return GateResult(gate.name, gate.severity, None, passed=False)


def _order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count("*"))


def _null_customer_rate(orders: DataFrame) -> DataFrame:
    return orders.agg(avg(isnull("customer_id").cast("int")))


def _total_local_revenue(orders: DataFrame) -> DataFrame:
    return orders.agg(F.sum(local_amount()))


def _duplicate_order_id_count(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").count().agg(count_if(col("count") > 1))
