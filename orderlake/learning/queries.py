"""Queries that fit the ML models on an export, holding out data to evaluate the predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.learning.categories import predict_categories
from orderlake.learning.churn import score_churn
from orderlake.learning.clusters import cluster_customers
from orderlake.learning.demand import forecast_demand
from orderlake.learning.recommendations import recommend_products
from orderlake.models.queries import load_snapshot_models
from orderlake.settings import Run
from orderlake.sources.snapshot import SAMPLE_RUN


def customer_clusters(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Cluster customers into four segments by recency, order count and lifetime value."""
    return cluster_customers(load_snapshot_models(spark, data_dir, run).dim_customers)


def customer_churn_scores(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return each customer's 60-day churn probability as of 60 days ago, and the actual outcome."""
    models = load_snapshot_models(spark, data_dir, run)
    return score_churn(
        models.fact_orders, models.as_of - timedelta(days=60), horizon_days=60
    )


def store_demand_forecast(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return forecast and actual daily orders per store for the last four weeks."""
    models = load_snapshot_models(spark, data_dir, run)
    return forecast_demand(
        models.stg_orders, models.as_of - timedelta(days=27), days=28
    )


def product_category_fill(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Predict every product's category, holding out 20% of the labelled products for testing."""
    products_df = load_snapshot_models(spark, data_dir, run).dim_products
    return predict_categories(products_df, held_out=col("product_id") % 5 == 0)


def product_recommendations(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Recommend five products per customer as of the month start, flagging those bought later."""
    models = load_snapshot_models(spark, data_dir, run)
    return recommend_products(
        models.stg_orders, models.dim_products, models.as_of.replace(day=1)
    )
