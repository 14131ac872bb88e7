"""Write pages to WARC files (ISO 28500) and scan WARC files for records.

Files are either ``*.warc.gz`` with one gzip member per record, as crawlers write them, or
uncompressed ``*.warc``. Tasks stream them through PyArrow's file systems, so any file size works.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from io import BufferedReader
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.scratch import stored
from orderlake.session import get_shuffle_partitions
from orderlake.sources.files import HadoopPath

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES = 4 << 20
_READ_BYTES = 8 << 10
_HEADER_BYTES = 64 << 10
_ROWS_PER_BATCH = 4_096
_HEADER_FIELD_PATTERN = re.compile(
    rb"^(WARC-Record-ID|WARC-Target-URI): *(.*?)\r?$", re.I | re.M
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d{1,18})[ \t]*\r?$", re.I | re.M
)

_FILE_SCHEMA = pa.schema(
    {"file": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_EXTENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "readable": pa.bool_(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


def write_warc(pages: DataFrame, output_dir: str, captured_at: datetime) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory, one file per partition.

    Returns one row per ``file`` with its ``records`` and ``bytes`` counts. Every input row becomes a
    resource record, including duplicates. Null html becomes an empty block and a null URL becomes
    ``about:blank``. Extra columns are ignored, and empty input produces an empty directory. Each file
    is renamed from a temporary path once complete, so a failed task leaves no partial WARC file.
    """
    output_path = HadoopPath(pages.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(output_dir)
    output_path.make_folder()
    output_uri = output_path.address()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record.as_py() for batch in batches for record in batch["record"])
        if (first_record := next(records, None)) is None:
            return
        fs, path = FileSystem.from_uri(output_uri)
        file_name = f"pages-{TaskContext.get().partitionId():06}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        file_stats = {"file": file_name, "records": 0, "bytes": 0}
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for record in chain([first_record], records):
                file_stats["records"] += 1
                file_stats["bytes"] += stream.write(
                    gzip.compress(record, compresslevel=4, mtime=0)
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.RecordBatch.from_pylist([file_stats], _FILE_SCHEMA)

    records = pages.select(_resource_record(captured_at).alias("record"))
    return stored(
        records.mapInArrow(write_partition, from_arrow_schema(_FILE_SCHEMA)),
        "warc-files",
    )


def scan_warc(
    spark: SparkSession, input_dir: str, split_bytes: int = 256 << 20
) -> DataFrame:
    """Split every WARC file under a directory into extents, each with the SHA-256 of its raw bytes.

    An extent is either one record, with its ``record_id`` and ``url``, or a corrupt byte range
    (``readable`` is false) that ends at the next valid record. Every byte belongs to exactly one
    extent, so corruption never hides later records. ``file`` is relative to ``input_dir``. An empty
    file has no extents.

    Uncompressed records have no checksum, so they are readable if their header and length are valid.

    Large files are scanned by several tasks, each starting at the first record in its split. Only a
    WARC file embedded uncompressed in a record can cause a false boundary and overlapping extents.
    """
    depth = HadoopPath(spark, input_dir).depth()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for split in (row for batch in batches for row in batch.to_pylist()):
            fs, path = FileSystem.from_uri(
                split["file_path"].replace("s3a://", "s3://", 1)
            )
            with fs.open_input_file(path) as stream:
                buffered = BufferedReader(stream, _BUFFER_BYTES)
                archive = _WarcFile(
                    buffered, stream.size(), compressed=path.endswith(".gz")
                )
                for extent in archive.extents(split["start"], split_bytes):
                    rows.append({"file": split["file"], **extent})
                    if len(rows) == _ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _EXTENT_SCHEMA)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, _EXTENT_SCHEMA)

    listing = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    relative_path = regexp_replace("path", rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    start_offsets = explode(sequence(lit(0), "length", lit(split_bytes))).alias("start")
    splits = listing.select(
        "_metadata.file_path", relative_path.alias("file"), start_offsets
    )
    repartitioned = splits.repartition(get_shuffle_partitions(spark), "file", "start")
    return repartitioned.mapInArrow(scan_partition, from_arrow_schema(_EXTENT_SCHEMA))


def _resource_record(captured_at: datetime) -> Column:
    block = coalesce("html", lit(""))
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    page_hash = md5(concat_ws("\n", col("page_id").cast("string"), url, block))
    record_id = regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    fields = {
        "WARC-Type": lit("resource"),
        "WARC-Record-ID": concat(lit("<urn:uuid:"), record_id, lit(">")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
        "WARC-Block-Digest": concat(lit("sha256:"), sha2(block, 256)),
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length(block).cast("string"),
    }
    header = (concat(lit(f"{field}: "), value) for field, value in fields.items())
    blank = lit("")
    lines = (lit("WARC/1.1"), *header, blank, block, blank, blank)
    return concat_ws("\r\n", *lines).cast("binary")


@dataclass(frozen=True)
class _WarcFile:
    """Reader for a single open WARC file."""

    stream: BinaryIO
    size: int
    compressed: bool

    def extents(self, start: int, length: int) -> Iterator[dict]:
        """Yield the extents from this split's first record up to the next split's first record."""
        offset = start
        if 0 < start < self.size and not self._record_at(start):
            offset += self._damage_at(start)["length"]
        while offset < self.size:
            record = self._record_at(offset)
            if record and offset >= start + length:
                return
            extent = record or self._damage_at(offset)
            yield {"offset": offset, **extent}
            offset += extent["length"]

    def _record_at(self, offset: int) -> dict | None:
        self.stream.seek(offset)
        return self._gzip_member() if self.compressed else self._plain_record(offset)

    def _gzip_member(self) -> dict | None:
        """Read the record at the current position if it is a complete gzip member with a WARC header."""
        decompressor = zlib.decompressobj(wbits=31)
        digest = hashlib.sha256()
        length, prefix = 0, b""
        while not decompressor.eof:
            chunk = self.stream.read(_READ_BYTES)
            try:
                prefix += decompressor.decompress(chunk)[: _HEADER_BYTES - len(prefix)]
            except zlib.error:
                return None
            if not chunk:
                return None
            bytes_consumed = len(chunk) - len(decompressor.unused_data)
            digest.update(chunk[:bytes_consumed])
            length += bytes_consumed
        if not prefix.startswith(_WARC_MAGIC):
            return None
        return _parse_record_metadata(
            prefix.partition(_BLANK_LINE)[0], length, digest.digest()
        )

    def _plain_record(self, offset: int) -> dict | None:
        """Read the uncompressed record at ``offset`` if a blank line ends it at its declared length."""
        header, separator, _ = self.stream.read(_HEADER_BYTES).partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not (header.startswith(_WARC_MAGIC) and separator and length_match):
            return None
        length = len(header) + int(length_match[1]) + 2 * len(_BLANK_LINE)
        if offset + length > self.size:
            return None
        self.stream.seek(offset + length - len(_BLANK_LINE))
        if self.stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        self.stream.seek(offset)
        digest = hashlib.sha256()
        for bytes_read in range(0, length, _BUFFER_BYTES):
            digest.update(self.stream.read(min(_BUFFER_BYTES, length - bytes_read)))
        return _parse_record_metadata(header, length, digest.digest())

    def _damage_at(self, offset: int) -> dict:
        """Return the unreadable extent from ``offset`` to the next valid record or end of file."""
        magic = _GZIP_MAGIC if self.compressed else _WARC_MAGIC
        digest, end = hashlib.sha256(), offset
        while end == offset or (end < self.size and not self._record_at(end)):
            self.stream.seek(end)
            chunk = self.stream.read(_READ_BYTES + len(magic))
            magic_index = chunk.find(magic, 1)
            skipped = chunk[: magic_index if magic_index > 0 else _READ_BYTES]
            digest.update(skipped)
            end += len(skipped)
        return {"length": end - offset, "digest": digest.digest(), "readable": False}


def _parse_record_metadata(header: bytes, length: int, digest: bytes) -> dict:
    matches = _HEADER_FIELD_PATTERN.findall(header)
    fields = {name.lower(): value.decode(errors="replace") for name, value in matches}
    return {
        "length": length,
        "digest": digest,
        "readable": True,
        "record_id": fields.get(b"warc-record-id"),
        "url": fields.get(b"warc-target-uri"),
    }
