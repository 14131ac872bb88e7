"""Category prediction for uncategorized products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    log,
    log1p,
    lower,
    mode,
    nullif,
    regexp_extract_all,
    struct,
    when,
)

from orderlake.functions.text import strip
from orderlake.operators.lookup import join_lookup
from orderlake.scratch import checkpoint


def predict_categories(products_df: DataFrame, held_out: Column) -> DataFrame:
    """Predict every product's category from its name and brand.

    The model trains on labelled products, except those for which ``held_out`` is true. These form
    the ``test`` split, which is used to estimate accuracy on the unlabelled products.
    """
    label = nullif(strip("category"), lit(""))
    split = when(label.isNull(), "unlabelled").when(held_out, "test").otherwise("train")
    examples_df = checkpoint(
        products_df.select(
            "product_id",
            label.alias("known_category"),
            split.alias("split"),
            _feature_tokens().alias("clues"),
        )
    )
    train_df = examples_df.filter(col("split") == "train")
    predictions_df = _predict_naive_bayes(
        train_df.withColumnRenamed("known_category", "category"), examples_df
    )
    majority_class = train_df.agg(mode("known_category", deterministic=True)).scalar()
    return examples_df.join(predictions_df, "product_id", "left").select(
        "product_id",
        "known_category",
        "split",
        coalesce("category", majority_class).alias("predicted_category"),
    )


def _feature_tokens() -> Column:
    """Return the distinct words in the product name, plus the brand as a single token."""
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{N}]+"), 0)
    brand = concat(lit("brand: "), nullif(lower(strip("brand")), lit("")))
    return array_compact(array_union(coalesce(words, array()), array(brand)))


def _predict_naive_bayes(train_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Predict the ``category`` of each example that shares a token with the training set.

    Each token's category distribution is smoothed towards the class priors (``share``). A token
    then adds ``log(1 + count / share)`` only to the categories it occurred with, so the model is a
    sparse table and scoring is a join, regardless of vocabulary size.
    """
    class_counts_df = train_df.groupBy("category").count()
    priors_df = class_counts_df.select(
        "category",
        (col("count") / class_counts_df.agg(F.sum("count")).scalar()).alias("share"),
    )
    token_counts_df = (
        train_df.withColumn("clue", explode("clues"))
        .groupBy("clue", "category")
        .count()
    )
    # Decimal sums are order-independent, so identical products get identical predictions.
    weights_df = join_lookup(token_counts_df, priors_df, "category").select(
        "clue",
        "category",
        log("share").cast("decimal(18, 9)").alias("prior"),
        log1p(col("count") / col("share")).cast("decimal(18, 9)").alias("evidence"),
    )
    tokens_df = examples_df.select("product_id", explode("clues").alias("clue"))
    return (
        join_lookup(tokens_df, weights_df, "clue", "inner")
        .groupBy("product_id", "category")
        .agg((F.max("prior") + F.sum("evidence")).alias("score"))
        .groupBy("product_id")
        .agg(F.max(struct("score", "category")).category.alias("category"))
    )
