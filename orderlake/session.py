"""SparkSession defaults and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs that must be set before the session starts. None of them affects query results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.filesourceTableRelationCacheSize": "0",
}

_DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce cached DataFrames; otherwise a few cached rates produce hundreds of files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Even a small load opens a file per date partition, so keep writes parallel across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # Unlike INT96, this encoding has row-group statistics, so timestamp filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming aggregation state off-heap, checkpoint only each batch's changes, and disable
    # row count tracking to avoid a read before every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(app_name: str = "orderlake") -> SparkSession:
    """Return a SparkSession for the CLI; master and resource settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default tuning configs without overriding values set by the caller."""
    defaults = dict(_DEFAULTS)
    if spark.sparkContext.master.startswith("local"):
        cores = str(spark.sparkContext.defaultParallelism)
        # List date partitions in one wave of tasks instead of one task per directory.
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
        # Stateful streams open a state store per shuffle partition; 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = cores
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        # AQE uses runtime sizes rather than planner estimates, so its threshold can be higher.
        defaults["spark.sql.adaptive.autoBroadcastJoinThreshold"] = "64MB"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def invalidate_table_listings(spark: SparkSession) -> None:
    """Invalidate cached file listings for catalog tables after writing directly to their paths."""
    spark._jsparkSession.sessionState().catalog().invalidateAllCachedTables()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on independent items concurrently, so that small jobs share the cluster.

    Results are returned in input order. If any action fails, the first error is raised only after
    all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
