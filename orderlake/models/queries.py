"""Entry points that build each model from a snapshot of the warehouse inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.dates import utc_day
from orderlake.models import currency, facts, history, identity
from orderlake.models.star import Models
from orderlake.settings import Run
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot
from orderlake.sources.warehouse import Warehouse


def load_snapshot_models(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> Models:
    """Return the models built on a snapshot's raw tables, as of the run date."""
    return Models(Snapshot(spark, data_dir).read, run.day)


def stg_orders(spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN) -> DataFrame:
    """Return the cleaned current state of each order."""
    return load_snapshot_models(spark, data_dir, run).stg_orders


def stg_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return one cleaned record per customer."""
    return load_snapshot_models(spark, data_dir, run).stg_customers


def stg_exchange_rates(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the most recently fetched rate per currency and date, with typed columns."""
    return load_snapshot_models(spark, data_dir, run).stg_exchange_rates


def stg_supplier_catalog(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the cleaned catalog rows with their source file and run ID."""
    return load_snapshot_models(spark, data_dir, run).stg_supplier_catalog


def stg_products(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return product attributes from orders and supplier catalogs, including conflicting rows."""
    return load_snapshot_models(spark, data_dir, run).stg_products


def fact_orders(spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN) -> DataFrame:
    """Rebuild the fact table, write it partitioned by order date and return the stored rows."""
    return _rebuild_mart(spark, data_dir, run, "fact_orders")


def dim_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Write and return the customer dimension."""
    return _rebuild_mart(spark, data_dir, run, "dim_customers")


def dim_products(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Write and return the product dimension."""
    return _rebuild_mart(spark, data_dir, run, "dim_products")


def dim_currency(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Write and return the currency dimension."""
    return _rebuild_mart(spark, data_dir, run, "dim_currency")


def dim_store(spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN) -> DataFrame:
    """Write and return the store dimension."""
    return _rebuild_mart(spark, data_dir, run, "dim_store")


def convert_to_usd(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Convert the unit price of every row in the CDC log to USD."""
    models = load_snapshot_models(spark, data_dir, run)
    return currency.convert_to_usd(
        models.raw_orders.select(
            "order_id", "currency_code", "order_date", "unit_price_local"
        ),
        models.stg_exchange_rates,
        amount=col("unit_price_local"),
        currency=col("currency_code"),
        day=utc_day("order_date"),
    )


def fx_rate_restatement(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Revalue orders booked without a rate, using the latest rate as of their order date."""
    models = load_snapshot_models(spark, data_dir, run)
    rates = models.stg_exchange_rates
    return currency.restate_stale_orders(models.fact_orders, rates, models.as_of)


def customer_order_stats(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Aggregate the fact table by customer ID, including IDs with no customer record."""
    return facts.aggregate_customer_orders(
        load_snapshot_models(spark, data_dir, run).fact_orders
    )


def distinct_customer_keys(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the distinct customer keys in each run's raw orders."""
    return facts.get_customer_keys_per_batch(
        Snapshot(spark, data_dir).read("raw_orders")
    )


def order_version_history(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return every version of each order with its validity period."""
    return history.build_order_history(Snapshot(spark, data_dir).read("raw_orders"))


def customer_segment_history(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Write and return each customer's segment history, with one row per validity period."""
    snapshot = Snapshot(spark, data_dir)
    periods = history.customer_segment_history(
        snapshot.read("raw_customers"), snapshot.read("load_runs")
    )
    table = Warehouse.in_scratch(spark).table(
        "marts/customer_segment_history", periods.schema
    )
    table.replace(periods)
    return table.read()


def customer_identity_groups(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Map each customer ID to its group of accounts linked by shared email addresses."""
    return identity.resolve_customer_identities(
        Snapshot(spark, data_dir).read("raw_customers")
    )


def _rebuild_mart(spark: SparkSession, data_dir: str, run: Run, name: str) -> DataFrame:
    table = Warehouse.in_scratch(spark).mart(name)
    table.replace(load_snapshot_models(spark, data_dir, run)[name])
    return table.read()
