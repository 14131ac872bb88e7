"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table without assuming that the table is small.

    There is no broadcast hint, so Spark broadcasts the lookup table only if it is below the
    session's broadcast threshold. Otherwise it shuffles both sides, and adaptive query execution
    (AQE) splits skewed partitions of ``df`` across tasks.

    Skew join optimization requires a shuffle on each side of the join. A table already grouped by
    the join key would skip that shuffle and leave the hot key in a single task. The rebalance
    hint prevents this.
    """
    return df.join(lookup.hint("rebalance"), on, how)
