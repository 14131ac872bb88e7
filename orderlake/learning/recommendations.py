"""Top-N product recommendations per customer.

A customer is modelled as first choosing a subcategory (the ``shelf`` column), then a product within
it by popularity. Subcategory probabilities come from the customer's purchase history, smoothed
towards the global distribution.

No customer-product cross join is needed. Within a subcategory, and across all subcategories the
customer has never bought from, the score is monotonic in popularity. The top ``n`` new products are
therefore among the first ``n + already bought`` of those rankings. This gives the exact top ``n``
from a candidate set that is linear in the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    lower,
    row_number,
    struct,
    when,
)

from orderlake.functions.dates import utc_day
from orderlake.functions.text import strip
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import join_lookup
from orderlake.operators.sequences import replicate_rows, with_rank
from orderlake.scratch import checkpoint

# Weight of the global prior, as a pseudo-count of customer purchases.
PRIOR_PURCHASES = 3.0
_ALL_CATEGORIES = "all"


def recommend_products(
    staged_orders_df: DataFrame, products_df: DataFrame, first_day: date, top_n: int = 5
) -> DataFrame:
    """Return each customer's ``top_n`` products, excluding those they bought before ``first_day``.

    Training uses only earlier orders. Later orders populate ``bought_later`` for evaluation.
    """
    is_history = utc_day("order_date") < first_day
    subcategory_key = concat_ws(
        " ", lit("shelf"), lower(strip(coalesce("subcategory", "category")))
    )
    interactions_df = (
        staged_orders_df.dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(
            bool_or(is_history).alias("bought"),
            bool_or(~is_history).alias("bought_later"),
        )
    )
    interactions_df = checkpoint(
        join_lookup(interactions_df, products_df, "product_id").select(
            *interactions_df.columns, subcategory_key.alias("shelf")
        )
    )

    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        union_all(
            [
                _score_candidates(interactions_df.filter("bought"), top_n),
                interactions_df,
            ]
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            *[
                bool_or(flag).eqNullSafe(True).alias(flag)
                for flag in ("bought", "bought_later")
            ],
        )
        .filter(col("score").isNotNull() & ~col("bought"))
        .withColumn("position", row_number().over(score_window))
        .filter(col("position") <= top_n)
        .withColumn("position", col("position").cast("long"))
        .select("customer_id", "position", "product_id", "score", "bought_later")
    )


def _score_candidates(purchases_df: DataFrame, top_n: int) -> DataFrame:
    """Generate and score a candidate set containing each customer's ``top_n`` products.

    A customer-product pair may appear twice, in which case the higher score applies.
    """
    ranking_key = explode(array("shelf", lit(_ALL_CATEGORIES)))
    purchase_counts_df = (
        purchases_df.withColumn("ranking", ranking_key)
        .groupBy("customer_id", "ranking")
        .agg(count("*").alias("own_purchases"))
    )
    rankings_df = with_rank(
        _compute_popularity(purchases_df).withColumn("ranking", ranking_key),
        keys=["ranking"],
        order_by=struct((-col("buyers")).alias("fewer_buyers"), "product_id"),
    )
    candidate_ranks_df = replicate_rows(
        purchase_counts_df, col("own_purchases") + top_n, "rank"
    )
    candidates_df = join_lookup(
        candidate_ranks_df, rankings_df, ["ranking", "rank"], "inner"
    )

    # A candidate found only in the global ranking has no subcategory term. If that term would be
    # nonzero, enough candidates in its subcategory outrank it that it could not reach the top N.
    subcategory_purchases = when(
        col("ranking") != _ALL_CATEGORIES, col("own_purchases")
    ).otherwise(0)
    score = subcategory_purchases * col("shelf_share") + PRIOR_PURCHASES * col(
        "overall_share"
    )
    return candidates_df.select("customer_id", "product_id", score.alias("score"))


def _compute_popularity(purchases_df: DataFrame) -> DataFrame:
    """Compute each product's buyer count and its share of subcategory and overall purchases."""
    buyer_counts_df = purchases_df.groupBy("product_id", "shelf").agg(
        count("*").alias("buyers")
    )
    subcategory_totals_df = buyer_counts_df.groupBy("shelf").agg(
        F.sum("buyers").alias("on_shelf")
    )
    return join_lookup(buyer_counts_df, subcategory_totals_df, "shelf").select(
        *buyer_counts_df.columns,
        (col("buyers") / col("on_shelf")).alias("shelf_share"),
        (col("buyers") / subcategory_totals_df.agg(F.sum("on_shelf")).scalar()).alias(
            "overall_share"
        ),
    )
