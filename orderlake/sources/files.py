"""Marker files and listings on any Spark-supported file system: HDFS, object store or disk."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# By default, a file stream ignores files over a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_FOLDER_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def validate_folder_name(name: str) -> str:
    """Validate and return an id used as a folder name, guarding against path traversal."""
    if not _FOLDER_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} must consist of letters, digits, '.', '_' and '-'")
    return name


@dataclass(frozen=True)
class HadoopPath:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def address(self) -> str:
        """Return the full URI in the form that PyArrow file systems accept on executors."""
        fs, path = self._open()
        return (
            fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)
        )

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as required for a catalog entry."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        fs, path = self._open()
        return fs.makeQualified(path).depth()

    def glob(self, pattern: str, non_empty: bool = False) -> list[HadoopPath]:
        """Return the entries under this folder that match a glob pattern, sorted by path."""
        statuses = (
            status
            for status in (self / pattern)._matches()
            if not non_empty or status.getLen()
        )
        paths = sorted(status.getPath().toString() for status in statuses)
        return [HadoopPath(self.spark, path) for path in paths]

    def has_match(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._matches())

    def last_names_first(self, pattern: str) -> Iterator[str]:
        """Lazily yield the names in this folder that match a glob pattern, in descending order."""
        statuses = (self / pattern)._matches()
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def write_text(self, text: str = "") -> None:
        fs, path = self._open()
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def working_folder(
        self, keep_on_error: Callable[[], bool] = lambda: False
    ) -> Iterator[HadoopPath]:
        """Yield a uniquely named temporary subfolder and delete it on exit.

        If the block raises and ``keep_on_error`` returns True, the subfolder is kept.
        """
        folder = self / uuid.uuid4().hex
        folder.make_folder()
        failed = True
        try:
            yield folder
            failed = False
        finally:
            if not (failed and keep_on_error()):
                fs, path = folder._open()
                fs.delete(path, True)

    def _matches(self):
        fs, path = self._open()
        return fs.globStatus(path) or []

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def list_indexed_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``address`` of each file in a scan's file index.

    Unlike the scan itself, this includes empty files. The paths are parallelized inside the JVM.
    """
    spark = scan_df.sparkSession
    input_files = scan_df._jdf.inputFiles()
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    num_partitions = min(max(paths.length(), 1), spark.sparkContext.defaultParallelism)
    paths_rdd = spark._jsc.sc().parallelize(
        paths, num_partitions, string_encoder.clsTag()
    )
    paths_dataset = spark._jsparkSession.createDataset(paths_rdd, string_encoder)
    return DataFrame(paths_dataset.toDF(), spark).toDF("address")
