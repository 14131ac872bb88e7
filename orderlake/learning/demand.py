"""Daily order forecasting per store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofweek,
    explode,
    floor,
    lit,
    sequence,
    when,
    zeroifnull,
)

from orderlake.functions.dates import days_between, utc_day
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import checkpoint

# Exponential decay factor per week, giving a half-life of about two weeks.
_WEEKLY_DECAY = 0.7
# Order count at which a store's weekday seasonality has the same weight as the chain-wide prior.
_SEASONALITY_PRIOR = 2_000


def forecast_demand(
    staged_orders_df: DataFrame, start_date: date, days: int = 28
) -> DataFrame:
    """Forecast daily orders per store from ``start_date``, using only earlier orders.

    The forecast is the store's exponentially smoothed weekly volume times the weekday's share.
    The output also includes the actual count and a seasonal naive baseline: the same weekday of
    the last training week. All stores are fitted at once by aggregating their daily counts.
    """
    daily_df = checkpoint(
        staged_orders_df.filter(col("store_key").isNotNull())
        .groupBy("store_key", utc_day("order_date").alias("order_day"))
        .agg(count("*").alias("orders"))
    )
    order_count = col("orders")
    weeks_ago = floor((days_between("order_day", lit(start_date)) - 1) / 7)
    weekday_stats_df = (
        daily_df.filter(col("order_day") < start_date)
        .groupBy("store_key", dayofweek("order_day").alias("weekday"))
        .agg(
            F.sum(order_count).alias("on_weekday"),
            F.sum(when(weeks_ago == 0, order_count)).alias("last_week"),
            F.sum(order_count * F.pow(_WEEKLY_DECAY, weeks_ago)).alias("decayed"),
            F.max(weeks_ago + 1).alias("weeks"),
        )
    )
    total_weight = (1 - F.pow(_WEEKLY_DECAY, F.max("weeks"))) / (1 - _WEEKLY_DECAY)
    store_stats_df = weekday_stats_df.groupBy("store_key").agg(
        F.sum("on_weekday").alias("on_all_days"),
        (F.sum("decayed") / total_weight).alias("weekly_volume"),
    )
    chain_shares_df = (
        weekday_stats_df.groupBy("weekday")
        .agg(F.sum("on_weekday").alias("usual"))
        .withColumn(
            "usual", col("usual") / weekday_stats_df.agg(F.sum("on_weekday")).scalar()
        )
    )

    forecast_dates = sequence(
        lit(start_date), lit(start_date + timedelta(days=days - 1))
    )
    store_dates_df = store_stats_df.withColumn("order_day", explode(forecast_dates))
    weekday_share = (
        zeroifnull("on_weekday") + _SEASONALITY_PRIOR * zeroifnull("usual")
    ) / (col("on_all_days") + _SEASONALITY_PRIOR)
    return (
        join_lookup(
            store_dates_df.withColumn("weekday", dayofweek("order_day")),
            chain_shares_df,
            "weekday",
        )
        .join(weekday_stats_df, ["store_key", "weekday"], "left")
        .join(daily_df, ["store_key", "order_day"], "left")
        .select(
            "store_key",
            "order_day",
            zeroifnull(order_count).alias("actual_orders"),
            zeroifnull("last_week").alias("naive_orders"),
            (col("weekly_volume") * weekday_share).alias("forecast_orders"),
        )
    )
