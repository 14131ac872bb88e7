"""Report queries that run against a snapshot of the warehouse inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.history import customer_segment_history
from orderlake.models.queries import load_snapshot_models
from orderlake.reports import customers, estimates, health, history, products, sales
from orderlake.scratch import checkpoint
from orderlake.settings import Run
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot


def revenue_kpis(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return revenue, average order value and order, customer, currency and store counts in one row."""
    return sales.revenue_kpis(load_snapshot_models(spark, data_dir, run).fact_orders)


def daily_revenue(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return USD revenue and order count per day."""
    return sales.daily_revenue(load_snapshot_models(spark, data_dir, run).fact_orders)


def sales_calendar(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return zero-filled daily orders and revenue for the date dimension through the as-of date."""
    models = load_snapshot_models(spark, data_dir, run)
    return sales.sales_calendar(models.fact_orders, models.dim_date, models.as_of)


def revenue_by_currency(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the top ten currencies by local-currency revenue."""
    return sales.revenue_by_currency(
        load_snapshot_models(spark, data_dir, run).fact_orders
    )


def revenue_by_store(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return revenue, order count and distinct customers per store."""
    return sales.revenue_by_store(
        load_snapshot_models(spark, data_dir, run).fact_orders
    )


def revenue_calendar_rollup(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return sales by category and month, with subtotals for quarters, years and all categories."""
    models = load_snapshot_models(spark, data_dir, run)
    return sales.revenue_calendar_rollup(
        models.fact_orders, models.dim_products, models.dim_date
    )


def top_products(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the top ten products by revenue."""
    models = load_snapshot_models(spark, data_dir, run)
    return products.top_products(models.fact_orders, models.dim_products)


def revenue_by_category(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return revenue, order count and distinct buyers per product category."""
    models = load_snapshot_models(spark, data_dir, run)
    return products.revenue_by_category(models.fact_orders, models.dim_products)


def catalog_summary(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Count products, brands and subcategories per category."""
    return products.catalog_summary(
        load_snapshot_models(spark, data_dir, run).dim_products
    )


def supplier_margin(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return USD revenue, catalog cost and gross margin per supplier."""
    models = load_snapshot_models(spark, data_dir, run)
    return products.supplier_margin(models.fact_orders, models.dim_products)


def customer_segments(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Count customers per segment."""
    return customers.customer_segments(
        load_snapshot_models(spark, data_dir, run).stg_customers
    )


def top_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the top ten customers by revenue."""
    models = load_snapshot_models(spark, data_dir, run)
    return customers.top_customers(models.spending, models.stg_customers)


def customers_by_country(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the top fifteen customer countries by revenue."""
    models = load_snapshot_models(spark, data_dir, run)
    return customers.customers_by_country(models.spending, models.stg_customers)


def customer_list(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return all customers with their order count and revenue, sorted by descending revenue."""
    models = load_snapshot_models(spark, data_dir, run)
    return customers.customer_list(models.spending, models.stg_customers)


def revenue_by_region(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return customer count, order count and revenue per region and country."""
    models = load_snapshot_models(spark, data_dir, run)
    regions = Snapshot(spark, data_dir).read("country_regions")
    return customers.revenue_by_region(models.spending, models.stg_customers, regions)


def cohort_retention(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return customer retention and spend by cohort month and months since first order."""
    return customers.cohort_retention(
        load_snapshot_models(spark, data_dir, run).fact_orders
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores from 1 to 5 for customers with orders."""
    measures = customers.rfm_measures(
        load_snapshot_models(spark, data_dir, run).dim_customers
    )
    return customers.rfm_scores(checkpoint(measures))


def data_freshness(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the fact table's date range, distinct pipeline run count and row count."""
    return health.data_freshness(load_snapshot_models(spark, data_dir, run).fact_orders)


def dedup_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return raw, staging and mart order counts, and the number of duplicated order IDs."""
    models = load_snapshot_models(spark, data_dir, run)
    return health.dedup_reconciliation(
        models.raw_orders, models.stg_orders, models.fact_orders
    )


def staging_outcomes(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Count each load run's raw order rows by staging outcome."""
    models = load_snapshot_models(spark, data_dir, run)
    return health.staging_outcomes(models.raw_orders, models.as_of)


def layer_row_counts(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return row counts for the ten main tables."""
    return health.layer_row_counts(load_snapshot_models(spark, data_dir, run))


def run_history(spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN) -> DataFrame:
    """Return the fact row count and order date range per load run."""
    return health.run_history(load_snapshot_models(spark, data_dir, run).fact_orders)


def fx_coverage(spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN) -> DataFrame:
    """Return the count and date range of staged daily FX rates."""
    return health.fx_coverage(
        load_snapshot_models(spark, data_dir, run).stg_exchange_rates
    )


def fx_rate_gaps(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the date ranges in which each currency's orders had no FX rate."""
    return health.fx_rate_gaps(load_snapshot_models(spark, data_dir, run).fact_orders)


def approx_active_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customers per store."""
    return estimates.active_customers(
        load_snapshot_models(spark, data_dir, run).stg_orders
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Estimate order value percentiles, per month and overall."""
    return estimates.order_value_quantiles(
        load_snapshot_models(spark, data_dir, run).fact_orders
    )


def month_close_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Compare each closed month's orders and revenue at close with current values, by change type."""
    models = load_snapshot_models(spark, data_dir, run)
    load_runs = Snapshot(spark, data_dir).read("load_runs")
    rates = models.stg_exchange_rates
    return history.reconcile_month_close(
        models.raw_orders, load_runs, rates, models.as_of
    )


def segment_revenue_attribution(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Aggregate monthly sales by the customer's segment at order time and current segment."""
    models = load_snapshot_models(spark, data_dir, run)
    load_runs = Snapshot(spark, data_dir).read("load_runs")
    segment_history = customer_segment_history(models.raw_customers, load_runs)
    return history.revenue_by_historical_segment(
        models.stg_orders, models.stg_exchange_rates, segment_history
    )
