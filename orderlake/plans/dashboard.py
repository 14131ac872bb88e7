"""Publish dashboard reports as tables that a front end can read directly."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.models.star import Models
from orderlake.operators.frames import cached
from orderlake.reports import customers, health, products, sales
from orderlake.session import run_concurrently
from orderlake.sources.files import validate_folder_name
from orderlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DASHBOARD_REPORTS: dict[str, Callable[[Models], DataFrame]] = {
    "data_freshness": lambda m: health.data_freshness(m.fact_orders),
    "revenue_kpis": lambda m: sales.revenue_kpis(m.fact_orders),
    "daily_revenue": lambda m: sales.daily_revenue(m.fact_orders),
    "revenue_by_currency": lambda m: sales.revenue_by_currency(m.fact_orders),
    "revenue_by_store": lambda m: sales.revenue_by_store(m.fact_orders),
    "top_products": lambda m: products.top_products(m.fact_orders, m.dim_products),
    "revenue_by_category": lambda m: products.revenue_by_category(
        m.fact_orders, m.dim_products
    ),
    "catalog_summary": lambda m: products.catalog_summary(m.dim_products),
    "customer_segments": lambda m: customers.customer_segments(m.dim_customers),
    "top_customers": lambda m: customers.top_customers(m.spending, m.dim_customers),
    "customers_by_country": lambda m: customers.customers_by_country(
        m.spending, m.dim_customers
    ),
    "customer_list": lambda m: customers.customer_list(m.spending, m.dim_customers),
    "dedup_reconciliation": lambda m: health.dedup_reconciliation(
        m.raw_orders, m.stg_orders, m.fact_orders
    ),
    "layer_row_counts": health.layer_row_counts,
    "run_history": lambda m: health.run_history(m.fact_orders),
    "fx_coverage": lambda m: health.fx_coverage(m.stg_exchange_rates),
}


@dataclass(frozen=True)
class PublishResult:
    """Control totals for a published report, or the error if publishing failed."""

    report: str
    row_count: int | None = None
    revenue_total: float | None = None
    error: str | None = None


class DashboardError(Exception):
    """Some reports failed to publish and keep their previous results. The rest were published."""


def ensure_published(results: Sequence[PublishResult]) -> None:
    """Raise ``DashboardError`` if any report failed."""
    failures = [
        f"{result.report}: {result.error}"
        for result in results
        if result.error is not None
    ]
    if failures:
        raise DashboardError("\n".join(["reports were not published:", *failures]))


def publish_dashboard(
    warehouse: Warehouse,
    models: Models,
    reports: Mapping[str, Callable[[Models], DataFrame]] = DASHBOARD_REPORTS,
) -> list[PublishResult]:
    """Write each report to ``reports/<name>``, overwriting its previous result.

    Pass models whose marts are stored or materialized. Their file listings are then fixed, so all
    reports read a consistent snapshot. A report that fails is returned with its error, keeps its
    previous result and does not stop the others.
    """

    def publish_report(name: str) -> PublishResult:
        try:
            return _write_report(warehouse, name, reports[name](models))
        except Exception as error:
            logger.exception("report %s could not be published", name)
            return PublishResult(name, error=str(error))

    with cached(models.spending):
        return run_concurrently(warehouse.spark, publish_report, reports)


def _write_report(warehouse: Warehouse, name: str, df: DataFrame) -> PublishResult:
    table = warehouse.table(f"reports/{validate_folder_name(name)}", df.schema)
    row_count = table.replace(df)
    revenue_col = next((column for column in df.columns if "revenue" in column), None)
    revenue_total = (
        None if revenue_col is None else table.read().agg(F.sum(revenue_col)).first()[0]
    )
    return PublishResult(name, row_count, revenue_total)
