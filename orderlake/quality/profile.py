"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    grouping,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderlake.functions.sketches import distinct_sketch, approx_top_k
from orderlake.operators.frames import union_all


def compute_approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and the approximate distinct count and mode per column.

    Scans the data once and shuffles only fixed-size sketches, so it can run on every load.
    """

    def build_column_stats(name: str) -> Column:
        value = col(name)
        frequent_items = approx_top_k(value, how_many=2)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            hll_sketch_estimate(distinct_sketch(value)).alias("distinct_estimate"),
            frequent_items.cast("array<struct<item: string, count: bigint>>").alias(
                "frequent"
            ),
            F.min(value).cast("string").alias("least"),
        )

    top_entry = get(F.filter("frequent", lambda entry: entry["item"].isNotNull()), 0)
    # Fall back to the minimum if the sketch finds no frequent item, since no value dominates.
    return (
        df.agg(
            array(*[build_column_stats(name) for name in columns]).alias("summaries")
        )
        .select(inline("summaries"))
        .withColumn("top_value", coalesce(top_entry["item"], "least"))
        .withColumn(
            "top_count", coalesce(top_entry["count"], isnotnull("least").cast("long"))
        )
        .drop("frequent", "least")
    )


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Return exact row, null and distinct non-null counts per column, in one scan."""
    columns = df.columns
    column_name = coalesce(*[when(grouping(name) == 0, name) for name in columns])
    has_value = greatest(lit(False), *[isnotnull(name) for name in columns])
    value_counts = (
        df.groupingSets([[name] for name in columns], *columns)
        .agg(column_name.alias("_column"), count("*").alias("_rows"))
        .select(
            col("_column").alias("column_name"), "_rows", has_value.alias("has_value")
        )
    )
    column_names_df = df.sparkSession.tvf.explode(lit(columns)).toDF("column_name")
    return (
        union_all([value_counts, column_names_df])
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("_rows")).alias("row_count"),
            zeroifnull(F.sum(when(~col("has_value"), col("_rows")))).alias(
                "null_count"
            ),
            count_if("has_value").alias("distinct_count"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact profile of each table, labeled by ``table_name``, to validate a reload."""
    return union_all(
        compute_exact_profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
