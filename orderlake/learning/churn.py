"""How likely each customer is to stop ordering."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from orderlake.functions.dates import days_between
from orderlake.scratch import checkpoint


def score_churn(facts: DataFrame, cutoff: date, horizon_days: int = 60) -> DataFrame:
    """Predict, as of ``cutoff``, who will place no order within the horizon.

    A logistic regression learns from the same question asked one horizon earlier, whose answers
    are all known by the cut-off. Later orders only fill ``churned``, for judging the prediction.
    Where the past holds no case of each outcome, everybody gets the smoothed base rate.
    """
    earlier = cutoff - timedelta(days=horizon_days)
    profiles = checkpoint(
        _build_customer_profiles(facts, [earlier, cutoff], horizon_days)
    )
    past = profiles.filter(col("cutoff") == earlier)
    probability = _fit_churn_probability(past, _features(horizon_days))
    return profiles.filter(col("cutoff") == cutoff).select(
        "customer_id", "prior_orders", "churned", probability.alias("churn_probability")
    )


def _build_customer_profiles(
    facts: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Each customer's history up to each cut-off and what followed it, from one pass."""
    age = days_between("order_date", "cutoff")
    prior_age = when(age >= 0, age)
    return (
        facts.filter(col("customer_id").isNotNull())
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            count(prior_age).alias("prior_orders"),
            F.min(prior_age).alias("days_silent"),
            F.max(prior_age).alias("days_known"),
            F.sum(exp(-prior_age / horizon_days)).alias("recent_orders"),
            (count_if(age.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(col("prior_orders") > 0)
    )


def _features(horizon_days: int) -> list[Column]:
    pace = col("prior_orders") / (col("days_known") + horizon_days)
    orders_missed = pace * col("days_silent")
    measures = ("days_silent", "recent_orders", pace * horizon_days, orders_missed)
    return [log1p(measure) for measure in measures]


def _fit_churn_probability(past: DataFrame, features: list[Column]) -> Column:
    """The trained model as a plain expression, so that scoring stays in generated code."""
    cases, churned = past.agg(count("*"), count_if("churned")).first()
    if churned in (0, cases):
        return lit((churned + 1) / (cases + 2))
    examples = past.select(
        array_to_vector(array(*features)).alias("features"),
        col("churned").cast("int").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(examples)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
