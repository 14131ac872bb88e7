"""Queries that run the gates, assertions and monitors on a snapshot of the warehouse's inputs."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.queries import load_snapshot_models
from orderlake.models.star import Models
from orderlake.operators.frames import cached, create_small_dataframe
from orderlake.quality import assertions, monitors
from orderlake.quality.gates import run_gates, build_standard_gates
from orderlake.quality.profile import compute_approx_profile
from orderlake.schemas import DAY, DOUBLE, BOOLEAN, LONG, STRING, schema
from orderlake.session import run_concurrently
from orderlake.settings import Run
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot

_PROFILED_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "currency_code",
    "store_key",
    "cdc_operation",
    "pipeline_run_id",
)


def quality_gates(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return each gate's result for the as-of date, the day before and the day after."""
    days = [run.day + timedelta(days=offset) for offset in (-1, 0, 1)]
    recent_orders = (
        Models(Snapshot(spark, data_dir).read, days[-1]).since(days[0]).stg_orders
    )
    gates = build_standard_gates()
    with cached(recent_orders):
        reports = run_concurrently(
            spark, lambda day: run_gates(recent_orders, day, gates), days
        )
    return create_small_dataframe(
        spark,
        [
            (report.day, gate.name, gate.severity.value, gate.result, gate.status)
            for report in reports
            for gate in report.results
        ],
        schema(
            as_of=DAY, check_name=STRING, severity=STRING, result=DOUBLE, status=STRING
        ),
    )


def assertion_suite(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the failure count of each standard assertion."""
    shared_models = (
        "stg_orders",
        "stg_customers",
        "stg_exchange_rates",
        "dim_products",
    )
    with load_snapshot_models(spark, data_dir, run).materialized(
        *shared_models
    ) as models:
        report = assertions.run_assertions(spark, models)
    return create_small_dataframe(
        spark,
        [(*astuple(result), result.passed) for result in report.results],
        schema(
            model=STRING, column_name=STRING, test=STRING, failures=LONG, passed=BOOLEAN
        ),
    )


def assert_row_rules(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return staged orders and fact rows that violate a not-null, positive or non-negative rule."""
    models = load_snapshot_models(spark, data_dir, run)
    return assertions.find_rule_violations(
        models, assertions.ORDER_RULES, row_id="order_id"
    )


def assert_unique_keys(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return duplicate order, customer and product IDs, before and after deduplication."""
    checks = [
        assertions.UniqueAssertion(model, key)
        for key, model_names in (
            ("order_id", ("raw_orders", "stg_orders")),
            ("customer_id", ("raw_customers", "stg_customers")),
            ("product_id", ("stg_products", "dim_products")),
        )
        for model in model_names
    ]
    return assertions.find_duplicate_keys(
        load_snapshot_models(spark, data_dir, run), checks
    )


def assert_relationships(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return fact rows with no matching dimension row, and orders without a known customer."""
    models = load_snapshot_models(spark, data_dir, run)
    orphans = assertions.find_orphan_rows(
        models, assertions.FACT_RELATIONSHIPS, row_id="order_id"
    )
    return orphans.select("test", "column_name", "order_id", "key_value")


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return daily order counts, revenue and the three volume alerts over the full history."""
    models = load_snapshot_models(spark, data_dir, run)
    return monitors.daily_volume_alerts(models.fact_orders, models.as_of)


def store_freshness_alerts(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return each store's days since its last order and its longest prior gap between orders."""
    models = load_snapshot_models(spark, data_dir, run)
    return monitors.check_store_freshness(models.stg_orders, models.as_of)


def late_arrival_profile(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the distribution of order ingestion lag in days."""
    models = load_snapshot_models(spark, data_dir, run)
    load_runs = Snapshot(spark, data_dir).read("load_runs")
    return monitors.profile_late_arrivals(
        models.stg_orders, models.raw_orders, load_runs
    )


def run_lineage_audit(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Count each run's rows in the four raw tables and flag unsuccessful runs that wrote rows."""
    read_table = Snapshot(spark, data_dir).read
    tables = {
        "order_rows": read_table("raw_orders"),
        "customer_rows": read_table("raw_customers"),
        "rate_rows": read_table("raw_exchange_rates"),
        "catalog_rows": read_table("raw_supplier_catalog"),
    }
    return monitors.audit_run_lineage(read_table("load_runs"), tables)


def approx_raw_profile(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Profile raw order ID and text columns: null count, approximate distinct count and mode."""
    return compute_approx_profile(
        Snapshot(spark, data_dir).read("raw_orders"), _PROFILED_COLUMNS
    )
