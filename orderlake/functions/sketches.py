"""Fixed-size approximate aggregates, for cases where exact ones would shuffle every value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, hll_sketch_agg, lit, when, xxhash64


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the non-null values (about 0.8% standard error).

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)


def approx_top_k(value: Column, how_many: int) -> Column:
    """Estimate the most frequent values, including null, as structs of ``item`` and ``count``.

    Count error is at most about 0.02% of the row count. The result may be empty if no value is
    frequent enough.
    """
    return call_function("approx_top_k", value, lit(how_many), lit(10_000))
