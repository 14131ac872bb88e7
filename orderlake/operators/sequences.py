"""Running totals and lead values, computed without sorting all rows of a key in one task.

A standard window sends all rows of a key to one reducer. Here the ordered rows are split into
blocks. One window runs within each block, a second runs over the per-block aggregates, and a join
combines the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from orderlake.scratch import checkpoint
from orderlake.session import get_shuffle_partitions


def with_sequence_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Add a running total and lead value within each key, in ascending ``order_by`` order.

    ``preceding`` is the total weight of the preceding rows, or their count by default.
    ``successor`` is the next row's ``order_by`` value, or null for the last row.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    Keys and blocks must not be null.
    """
    bucketed = df.withColumns(
        {"_block": block, "_weight": lit(1) if weight is None else weight}
    )
    block_key = [*keys, "_block"]
    window_frame = (Window.unboundedPreceding, -1)

    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_offsets = (
        bucketed.groupBy(*block_key)
        .agg(F.sum("_weight").alias("_weight"), F.min(order_by).alias("_start"))
        .select(
            *block_key,
            F.sum("_weight")
            .over(key_window.rowsBetween(*window_frame))
            .alias("_earlier_blocks"),
            lead("_start").over(key_window).alias("_next_block"),
        )
        .dropna(how="all", subset=["_earlier_blocks", "_next_block"])
    )

    block_window = Window.partitionBy(*block_key).orderBy(order_by)
    prefix_sum = F.sum("_weight").over(block_window.rowsBetween(*window_frame))
    return bucketed.join(block_offsets, block_key, "left").select(
        *df.columns,
        (zeroifnull("_earlier_blocks") + coalesce(prefix_sum, lit(0))).alias(
            "preceding"
        ),
        coalesce(lead(order_by).over(block_window), "_next_block").alias("successor"),
    )


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Add a 1-based ``rank`` within each key, for an ordering that has no natural blocks.

    Range partitions serve as the blocks. Their boundaries are sampled, so the result is
    checkpointed; otherwise a recomputed task could use different boundaries.
    """
    partitioned = checkpoint(
        df.withColumn("_order", order_by)
        .repartitionByRange(*keys, "_order")
        .withColumn("_range", spark_partition_id())
    )
    ranked = with_sequence_position(partitioned, keys, "_order", block=col("_range"))
    return ranked.select(*df.columns, (col("preceding") + 1).alias("rank"))


def replicate_rows(
    df: DataFrame, count: Column, index_col: str, block: int = 1_024
) -> DataFrame:
    """Repeat each row ``count`` times (at least once), with a 1-based index in ``index_col``.

    Each row's index range is split into blocks, which are repartitioned across tasks before being
    exploded. A very large count therefore causes neither a huge array nor a straggler task.
    """
    block_start = explode(sequence(lit(1), count, lit(block)))
    blocks = df.withColumn("_first", block_start).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    indices = sequence("_first", least(col("_first") + block - 1, count))
    return blocks.withColumn(index_col, explode(indices)).drop("_first")
