"""The bronze and quarantine zones, laid out as ``<source>/dt=<load day>/run=<run id>/``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    parse_url,
    size,
    split,
    substring,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StructType

from orderlake.functions.text import percent_decode
from orderlake.operators.frames import create_small_dataframe, union_all
from orderlake.schemas import DAY, STRING, schema
from orderlake.sources.files import HadoopPath, validate_folder_name


@dataclass(frozen=True)
class FileFormat:
    """A storage format, with its file name glob and Spark read/write options."""

    name: str
    spark_format: str
    pattern: str
    options: dict[str, str]


PARQUET = FileFormat("parquet", "parquet", "*.parquet", {})
JSON_LINES = FileFormat(
    "jsonl",
    "json",
    "*.{json,jsonl}",
    {
        # Write null fields explicitly, since they are often the reason a record was rejected.
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "timeZone": "UTC",
        "maxStringLen": str(2**31 - 1),
        "mode": "FAILFAST",
    },
)
FILE_FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON_LINES)}


@dataclass(frozen=True)
class Zone:
    """A landing zone in which each run writes only to its own partitions."""

    spark: SparkSession
    path: str

    def land(
        self,
        source: str,
        df: DataFrame,
        run_id: str,
        file_format: FileFormat = PARQUET,
        is_empty: bool | None = None,
    ) -> int:
        """Write ``df`` as a run's output for one source and return the row count.

        ``load_day`` determines each row's partition and is not stored in the files. Empty input
        creates nothing; pass ``is_empty``, if known, to skip the emptiness check. A retry replaces
        all output of earlier attempts, including days for which it has no rows.
        """

        def build_writer(output_df: DataFrame):
            writer = output_df.write.mode("overwrite").format(file_format.spark_format)
            return writer.options(**file_format.options)

        for previous_attempt_dir in self._run_folders(source, run_id):
            empty_df = create_small_dataframe(
                self.spark, [], df.drop("load_day").schema
            )
            build_writer(empty_df).save(previous_attempt_dir.path)
        if df.isEmpty() if is_empty is None else is_empty:
            return 0

        observation = Observation()
        landing_df = df.withColumnRenamed("load_day", "dt").withColumn(
            "run", lit(run_id)
        )
        (
            build_writer(landing_df.observe(observation, count("*").alias("rows")))
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "run")
            .save(self._source_folder(source).path)
        )
        return observation.get["rows"]

    def has(self, source: str) -> bool:
        """Return whether any data has ever landed for a source."""
        return self._source_folder(source).exists()

    def read(
        self, source: str, read_schema: StructType, run_id: str | None = None
    ) -> DataFrame:
        """Read a source, optionally for a single run. Columns missing from a file are null."""
        return self.read_with_origin(source, read_schema, run_id).select(
            *read_schema.names
        )

    def read_with_origin(
        self, source: str, read_schema: StructType, run_id: str | None = None
    ) -> DataFrame:
        """Like ``read``, but add the ``file_format`` and ``load_day`` of each row's file."""
        if run_id is None:
            folders = [self._source_folder(source)] if self.has(source) else []
        else:
            folders = self._run_folders(source, run_id)
        if not folders:
            origin_schema = schema(file_format=STRING, load_day=DAY)
            return create_small_dataframe(
                self.spark, [], StructType([*read_schema, *origin_schema])
            )
        load_day = _parse_load_day("_metadata.file_path")
        return union_all(
            self._files(file_format.spark_format, file_format)
            .schema(read_schema)
            .options(**file_format.options)
            .load([folder.path for folder in folders])
            .withColumns({"file_format": lit(file_format.name), "load_day": load_day})
            for file_format in FILE_FORMATS.values()
        )

    def inventory(self) -> DataFrame:
        """Return load days, rows, files and bytes per source, using only the zone's files.

        Parquet row counts come from the file footers, without reading any column data.
        """
        zone = HadoopPath(self.spark, self.path)
        if zone.exists():
            file_stats_df = self._file_tallies()
        else:
            file_stats_df = create_small_dataframe(
                self.spark, [], schema(path=STRING)
            ).withColumns(dict.fromkeys(("rows", "bytes"), lit(None).cast("long")))
        path_segments = split(parse_url("path", lit("PATH")), "/")
        source = percent_decode(path_segments[zone.depth() + 1])
        load_day = _parse_load_day("path")
        return (
            file_stats_df.filter(size(path_segments) > zone.depth() + 2)
            .groupBy(source.alias("source"))
            .agg(
                count_distinct(load_day).alias("load_days"),
                F.min(load_day).alias("first_load_day"),
                F.max(load_day).alias("last_load_day"),
                zeroifnull(F.sum("rows")).alias("row_count"),
                count("bytes").alias("file_count"),
                F.sum("bytes").alias("total_bytes"),
            )
        )

    def _file_tallies(self) -> DataFrame:
        """Return two rows per data file: one with its size and one with its record count."""
        path = col("_metadata.file_path").alias("path")
        size_dfs = [
            self._files("binaryFile", file_format)
            .load(self.path)
            .select(path, col("length").alias("bytes"))
            for file_format in FILE_FORMATS.values()
        ]
        record_dfs = [
            self._files("parquet", PARQUET)
            .schema(schema(pipeline_run_id=STRING))
            .load(self.path),
            self._files("text", JSON_LINES).load(self.path).filter(col("value") != ""),
        ]
        count_dfs = [
            df.groupBy(path).agg(count("*").alias("rows")) for df in record_dfs
        ]
        return union_all(size_dfs + count_dfs)

    def _files(self, spark_format: str, file_format: FileFormat) -> DataFrameReader:
        reader = self.spark.read.format(spark_format)
        return reader.options(
            recursiveFileLookup=True, pathGlobFilter=file_format.pattern
        )

    def _source_folder(self, source: str) -> HadoopPath:
        return HadoopPath(self.spark, self.path) / validate_folder_name(source)

    def _run_folders(self, source: str, run_id: str) -> list[HadoopPath]:
        return self._source_folder(source).glob(
            f"dt=*/run={validate_folder_name(run_id)}"
        )


def _parse_load_day(file_path: str) -> Column:
    return substring(substring_index(file_path, "/dt=", -1), 1, 10).try_cast("date")
