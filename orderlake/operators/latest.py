"""Deduplication of a log to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``precedence`` descending with nulls last.

    Spark applies a window group limit before and after the shuffle. Each map task emits one row
    per key, so even a key with millions of versions does not cause reducer skew.
    End ``precedence`` with all remaining columns as tie-breakers for a deterministic result.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[desc_nulls_last(expr) for expr in precedence]
    )
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")
