"""Shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import run_concurrently, setting
from orderlake.sources.files import HadoopPath

_scratch_lock = threading.Lock()

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder that lasts as long
    as the process.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="orderlake-")
            atexit.register(shutil.rmtree, root, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results used after the caller returns."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def create_session_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    session_dir = HadoopPath(spark, new_scratch_path(spark, prefix))
    session_dir.make_temporary_folder()
    return session_dir.path


def stored(df: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as Parquet for the application's lifetime and read it back.

    This truncates the lineage, so upstream shuffle files are cleaned up immediately instead of
    accumulating during a long job.
    """
    spark = df.sparkSession
    path = f"{create_session_dir(spark, prefix)}/rows"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def written_once(spark: SparkSession, *frames: DataFrame) -> Iterator[list[DataFrame]]:
    """Materialize DataFrames as temporary Parquet and yield the copies, read back with ``spark``.

    The copies are only valid inside the ``with`` block. Unlike checkpoints, they support column
    pruning and give the planner accurate size statistics.
    """
    with HadoopPath(spark, get_scratch_root(spark)).working_folder() as temp_dir:

        def materialize(index: int) -> DataFrame:
            path = (temp_dir / str(index)).path
            frames[index].write.parquet(path)
            return spark.read.schema(frames[index].schema).parquet(path)

        yield run_concurrently(spark, materialize, range(len(frames)))
