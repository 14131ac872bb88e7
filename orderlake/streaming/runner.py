"""Helpers for reading input directories as streams and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, unix_micros, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderlake.sources.files import NO_FILE_AGE_LIMIT_OPTIONS


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    ``max_batch_bytes`` limits the micro-batch size, so a backlog is processed over several batches.
    """
    reader = spark.readStream.schema(schema).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from ``checkpoint_dir``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start_stream(
    writer: DataStreamWriter, checkpoint_dir: str, every: str = "1 minute"
) -> StreamingQuery:
    """Start a streaming query in the background, resuming from ``checkpoint_dir``."""
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=every)
        .start()
    )


def split_by_time(df: DataFrame, time_col: Column, count: int) -> list[DataFrame]:
    """Split a stored table into time ranges with roughly equal row counts for stream replay.

    Every row belongs to exactly one split. Rows with a null timestamp go in the first.
    """
    micros = unix_micros(time_col)
    quantiles = [i / count for i in range(1, count)]
    bounds = df.agg(percentile_approx(micros, quantiles, 100)).first()[0] or []
    split_index = sum(((micros > bound).cast("int") for bound in bounds), lit(0))
    return [df.filter(zeroifnull(split_index) == i) for i in range(count)]
