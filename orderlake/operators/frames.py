"""Helpers for creating, combining and caching DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def collect_utc_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate as a UTC datetime. A plain collect returns naive local time."""
    micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the context, leaving any that are already cached unchanged.

    Lineage is preserved, so partitions can be recomputed after executor loss.
    """
    persisted = [df.persist() for df in frames if not df.is_cached]
    try:
        yield
    finally:
        for df in reversed(persisted):
            df.unpersist()
