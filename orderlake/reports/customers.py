"""Customer segmentation, revenue and retention reports.

The reports take orders as ``spending``, pre-aggregated per customer. The counter-sale account
therefore joins as a single row, and orders with a null or unknown customer are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    floor,
    greatest,
    lit,
    log1p,
    months_between,
    nanvl,
    signum,
    when,
    zeroifnull,
)

from orderlake.functions.dates import month_start
from orderlake.functions.money import to_cents
from orderlake.operators.sequences import with_sequence_position

_NUM_SCORE_BUCKETS = 5


def customer_segments(customers: DataFrame) -> DataFrame:
    """Count customers per segment, largest segment first."""
    return (
        customers.groupBy(_segment_label())
        .agg(count("*").alias("customer_count"))
        .orderBy(desc("customer_count"))
    )


def top_customers(
    spending: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top customers by revenue. Customers without a name are labeled by ID."""
    fallback_name = concat(lit("Customer #"), col("customer_id").cast("string"))
    return (
        customers.join(spending, "customer_id")
        .select(
            "customer_id",
            coalesce("name", fallback_name).alias("customer_name"),
            to_cents("revenue").alias("lifetime_revenue"),
            col("orders").alias("total_orders"),
        )
        .orderBy(desc("lifetime_revenue"), "customer_id")
        .limit(top_n)
    )


def customer_list(spending: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's location, segment, order count and revenue, highest revenue first."""
    return (
        customers.join(spending, "customer_id", "left")
        .select(
            "customer_id",
            col("name").alias("customer_name"),
            "city",
            "country",
            _segment_label(),
            zeroifnull("orders").alias("orders"),
            to_cents(zeroifnull("revenue")).alias("revenue"),
        )
        .orderBy(desc("revenue"), "customer_id")
    )


def customers_by_country(
    spending: DataFrame, customers: DataFrame, top_n: int = 15
) -> DataFrame:
    """Return the top countries by revenue, with their customer counts."""
    return (
        _aggregate_by_country(spending, customers)
        .select("country", "customers", to_cents("revenue").alias("total_revenue"))
        .orderBy(desc("total_revenue"), asc_nulls_last("country"))
        .limit(top_n)
    )


def revenue_by_region(
    spending: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Sum customers, orders and revenue by region and country. Unmapped countries are 'Unknown'."""
    group_keys = [
        coalesce(name, lit("Unknown")).alias(name)
        for name in ("region", "country_name")
    ]
    return (
        _aggregate_by_country(spending, customers)
        .join(regions.withColumnRenamed("country_code", "country"), "country", "left")
        .groupBy(*group_keys)
        .agg(
            F.sum("customers").alias("customers"),
            F.sum("orders").alias("orders"),
            to_cents(F.sum("revenue")).alias("revenue"),
        )
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month.

    Orders with a null customer or outside the calendar range are excluded. Both windows run over
    monthly aggregates, so each window partition has at most one row per calendar month.
    """
    customer_months = (
        facts.dropna(subset=["customer_id", "date_key"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("total_amount_usd").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("long").alias("months_since")
    )
    active_customers = col("active_customers")
    cohort_size = F.max(active_customers).over(Window.partitionBy("cohort_month"))
    return (
        customer_months.groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            active_customers,
            "cohort_size",
            (active_customers / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def rfm_measures(customers: DataFrame) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) for each customer with orders.

    Recency is negated so that higher is better for all three measures.
    """
    return customers.filter(col("total_orders") > 0).select(
        "customer_id",
        (-col("days_since_last_order")).cast("double").alias("recency"),
        col("total_orders").cast("double").alias("frequency"),
        to_cents("lifetime_value_usd").alias("value"),
    )


def rfm_scores(measures: DataFrame) -> DataFrame:
    """Score each of the ``rfm_measures`` from 1 to 5 by the share of customers with a lower value.

    Scores are exact and ties get the same score. Instead of ranking every customer, this collects
    the minimum value for each score and compares customers against those few thresholds.
    ``measures`` is read twice.
    """
    columns = ("recency", "frequency", "value")
    thresholds = _score_thresholds(
        measures.unpivot([], list(columns), "measure", "amount")
    ).collect()
    scores = {name: lit(1).cast("long") for name in columns}
    for name, score, threshold in thresholds:
        scores[name] = greatest(scores[name], when(col(name) >= threshold, score))
    return measures.select(
        "customer_id",
        *[score.alias(f"{name}_score") for name, score in scores.items()],
        concat_ws("", *scores.values()).alias("rfm_code"),
    )


def _score_thresholds(amounts: DataFrame) -> DataFrame:
    """Return the minimum amount for each measure and score."""
    amount = col("amount")
    value_counts = amounts.groupBy("measure", amount).agg(count("*").alias("customers"))
    # Bucket on a log scale so each bucket spans a range of about 2%, regardless of magnitude.
    log_amount = nanvl(signum(amount) * log1p(F.abs(amount)), lit(float("inf")))
    bucket = floor(log_amount * 64)
    ranked_df = with_sequence_position(
        value_counts, ["measure"], "amount", bucket, weight=col("customers")
    )
    total_customers = value_counts.agg(
        F.sum("customers") / count_distinct("measure")
    ).scalar()
    score = 1 + floor(_NUM_SCORE_BUCKETS * col("preceding") / total_customers)
    return (
        ranked_df.withColumn("score", score)
        .groupBy("measure", "score")
        .agg(F.min(amount))
    )


def _aggregate_by_country(spending: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        customers.join(spending, "customer_id", "left")
        .groupBy("country")
        .agg(
            count("*").alias("customers"),
            zeroifnull(F.sum("orders")).alias("orders"),
            zeroifnull(F.sum("revenue")).alias("revenue"),
        )
    )


def _segment_label() -> Column:
    return coalesce("customer_segment", lit("Unknown")).alias("segment")
