"""Range bucketing: compute boundaries and assign values to ranges without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, lit, percentile_approx, when

from orderlake.functions.binding import let


def compute_range_boundaries(
    df: DataFrame, column: Column | str, num_ranges: int
) -> list:
    """Return ascending boundaries that split a numeric column into ranges of similar row counts."""
    if num_ranges < 2:
        return []
    percentiles = [i / num_ranges for i in range(1, num_ranges)]
    bounds = df.agg(
        percentile_approx(column, percentiles, max(1_000, 10 * num_ranges))
    ).first()[0]
    return sorted(set(bounds or []))


def range_index(key: Column, bounds: Sequence) -> Column:
    """Count the ascending ``bounds`` that are at or below ``key``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = lit(list(bounds))
    steps = lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def binary_search(value: Column) -> Column:
        def advance(acc: Column, step: Column) -> Column:
            return when(
                get(bounds_array, acc + step - 1) <= value, acc + step
            ).otherwise(acc)

        return aggregate(steps, lit(0), advance)

    return let(key, binary_search)
