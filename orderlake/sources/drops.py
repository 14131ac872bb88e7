"""List the files in the supplier drop folder and read them in bounded-size chunks."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.types import BinaryType

from orderlake.functions.text import percent_decode
from orderlake.operators.frames import create_small_dataframe
from orderlake.schemas import TIMESTAMP, LONG, SUPPLIER_COLUMNS, STRING, schema
from orderlake.sources.csv_text import CSV_FIELDS_PATTERN
from orderlake.sources.files import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    HadoopPath,
    list_indexed_files,
)
from orderlake.sources.tables import Table

CATALOG_PREFIX = "supplier_catalog_"
CHUNK_BYTES = 8 << 20

_BINARY_FILE_SCHEMA = schema(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)
_RENAMED_FILES_SCHEMA = schema(stored_as=STRING, true_name=STRING)
_PORTABLE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9 ._-]{0,199}\z"


@dataclass(frozen=True)
class DropFolder:
    """A folder of input files matching ``<prefix>*.csv`` (case-sensitive).

    Ingestion reports which ``expected_columns`` are missing from each file.
    """

    spark: SparkSession
    path: str
    prefix: str = CATALOG_PREFIX
    expected_columns: tuple[str, ...] = SUPPLIER_COLUMNS

    def listing(self) -> DataFrame:
        """Return the ``file_name`` and ``address`` of each matching file, including empty files.

        The listing is a point-in-time snapshot, so a file that arrives mid-run is neither read nor
        recorded. A missing folder produces an empty listing.
        """
        if not HadoopPath(self.spark, self.path).exists():
            return create_small_dataframe(
                self.spark, [], schema(file_name=STRING, address=STRING)
            )
        scan_df = self.spark.read.load(self.path, "binaryFile", pathGlobFilter="*.csv")
        return self._named(list_indexed_files(scan_df))

    def stream(self) -> DataFrame:
        """Return a streaming version of ``listing`` that emits each file once, on arrival."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        scan_df = reader.options(
            pathGlobFilter="*.csv", **NO_FILE_AGE_LIMIT_OPTIONS
        ).load(self.path)
        return self._named(scan_df.select(col("_metadata.file_path").alias("address")))

    @property
    def renamed(self) -> Table:
        """The mapping from stored to original names for files renamed by ``unpack_files``."""
        return Table(self.spark, f"{self.path}/_renamed/names", _RENAMED_FILES_SCHEMA)

    def _named(self, paths_df: DataFrame) -> DataFrame:
        file_name = percent_decode(substring_index("address", "/", -1))
        if self.renamed.location.exists():
            name_mapping_df = self.renamed.read().distinct()
            paths_df = paths_df.join(
                name_mapping_df, file_name == col("stored_as"), "left"
            )
            file_name = coalesce("true_name", file_name)
        files_df = paths_df.select(file_name.alias("file_name"), "address")
        return files_df.filter(is_drop_file(col("file_name"), self.prefix))


def is_drop_file(file_name: Column, prefix: str = CATALOG_PREFIX) -> Column:
    """Return whether the file name matches ``<prefix>*.csv``."""
    return file_name.startswith(prefix) & file_name.endswith(".csv")


def read_file_chunks(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the listed files into ``file_name`` and ``content`` rows, at least one per file.

    Each file is streamed and split on CSV record boundaries, never inside quotes, and every chunk
    starts with the file's header. This lets files of any size be parsed in parallel.
    """
    record_pattern = re.compile(rf"{CSV_FIELDS_PATTERN}\r?\n".encode())
    complete_records_pattern = re.compile(rb"(?:%b)*+" % record_pattern.pattern)

    def split_into_chunks(stream: pa.NativeFile) -> Iterator[bytes]:
        header = b""
        buffer = stream.read(len(BOM_UTF8)).removeprefix(BOM_UTF8)
        while True:
            buffer += stream.read(
                min(max(piece_bytes, len(buffer)), stream.size() - stream.tell())
            )
            if stream.tell() == stream.size():
                yield header + buffer
                return
            if end := complete_records_pattern.match(buffer).end():
                yield header + buffer[:end]
                header = header or record_pattern.match(buffer)[0]
                buffer = buffer[end:]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, batch_size = [], 0
        for file in (row for batch in batches for row in batch.to_pylist()):
            fs, path = FileSystem.from_uri(
                file["address"].replace("s3a://", "s3://", 1)
            )
            with fs.open_input_file(path) as stream:
                for chunk in split_into_chunks(stream):
                    chunks.append({"file_name": file["file_name"], "content": chunk})
                    batch_size += len(chunk) + len(file["file_name"])
                    if batch_size >= piece_bytes:
                        yield pa.RecordBatch.from_pylist(chunks)
                        chunks, batch_size = [], 0
        if chunks:
            yield pa.RecordBatch.from_pylist(chunks)

    chunks_df = files_df.mapInArrow(
        read_partition, "file_name string, content binary"
    ).hint("rebalance")
    return chunks_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def unpack_files(
    archive_df: DataFrame, path: str, prefix: str = CATALOG_PREFIX
) -> DropFolder:
    """Extract the ``<prefix>*.csv`` files from a table of ``file_name`` and ``content``.

    Files are written on the executors. A name that is not portable across file systems, or that
    could allow path traversal, is replaced by its hash and recorded in ``DropFolder.renamed``.
    """
    folder = DropFolder(archive_df.sparkSession, path, prefix)
    location = HadoopPath(folder.spark, path)
    location.make_folder()
    folder_uri = location.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, target_dir = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name, content in zip(batch["stored_as"].to_pylist(), batch["content"]):
                with fs.open_output_stream(
                    f"{target_dir}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns("content")

    name = col("file_name")
    hashed_name = concat(lit("~"), sha2(name, 256), lit(".csv"))
    files_df = archive_df.filter(is_drop_file(name, prefix)).select(
        when(name.rlike(_PORTABLE_NAME_PATTERN), name)
        .otherwise(hashed_name)
        .alias("stored_as"),
        name.alias("true_name"),
        "content",
    )
    folder.renamed.append(
        files_df.mapInArrow(write_partition, _RENAMED_FILES_SCHEMA).filter(
            "stored_as <> true_name"
        )
    )
    return folder
