"""Ingestion: validate each source, write valid records to bronze and quarantine invalid ones."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, zeroifnull
from pyspark.sql.types import StructType

from orderlake.operators.frames import cached, union_all
from orderlake.plans.audit import RunCounts, get_audit_table, audited
from orderlake.schemas import RATE_PAYLOADS
from orderlake.scratch import checkpoint
from orderlake.session import run_concurrently
from orderlake.settings import Run
from orderlake.sources.csv_text import audit_headers, parse_lines
from orderlake.sources.drops import DropFolder, read_file_chunks
from orderlake.sources.payloads import extract_rate_quotes
from orderlake.sources.warehouse import Warehouse
from orderlake.sources.zones import JSON_LINES, PARQUET, FileFormat
from orderlake.validation.contract import is_valid
from orderlake.validation.feeds import CATALOG, CUSTOMERS, FEEDS, ORDERS, RATES, Feed

logger = logging.getLogger(__name__)

# Spark's error conditions for a missing source path and an unreadable file.
_READ_ERROR_PATTERN = re.compile(r"\[(PATH_NOT_FOUND|FAILED_READ_FILE)[.\]].*")

# If the initial sample has an invalid record, the quarantine write need not wait for the counts.
_INITIAL_SAMPLE_SIZE = 500


@dataclass(frozen=True)
class Inbox:
    """Source locations for a run. An omitted source is treated as empty.

    The three paths point to Parquet data, filtered on ``received_at`` by the optional half-open
    time window. Supplier files are selected using the manifest instead.
    """

    orders: str | None = None
    customers: str | None = None
    rate_payloads: str | None = None
    supplier_files: DropFolder | None = None
    received_from: datetime | None = None
    received_before: datetime | None = None
    invert_quotes: bool = False


@dataclass(frozen=True)
class IngestResult:
    """Ingestion metrics for one source in one run.

    ``extracted`` and ``valid`` are measured on the validation output, ``loaded`` and
    ``quarantined`` on the rows written to bronze and quarantine, so data loss shows as a mismatch.
    A dry run writes nothing and instead populates ``outcomes`` with record counts by
    ``failed_fields``, with valid records under ``""``. ``warning`` reports files that were skipped
    as unreadable or have missing columns.
    """

    source: str
    extracted: int = 0
    valid: int = 0
    loaded: int = 0
    quarantined: int = 0
    outcomes: Mapping[str, int] = field(default_factory=dict)
    warning: str | None = None


def ingest(
    warehouse: Warehouse,
    inbox: Inbox,
    run: Run,
    *,
    dry_run: bool = False,
    bronze_format: FileFormat = PARQUET,
) -> list[IngestResult]:
    """Ingest rates, orders, customers and supplier files under one run ID, and audit the run.

    Unreadable rate files are treated as empty and reported, since orders can be processed without
    fresh rates. Any other error fails the run; retrying with the same ID neither loses nor
    duplicates data. A dry run validates the same records but writes nothing to the warehouse.
    """
    ingestion = Ingestion(warehouse, run, dry_run, bronze_format)
    if dry_run:
        return ingestion.land_inbox(inbox, RunCounts())
    with audited(warehouse, run) as counts:
        return ingestion.land_inbox(inbox, counts)


@dataclass(frozen=True)
class Ingestion:
    """Ingestion steps for one run, for batch and streaming jobs that handle their own auditing."""

    warehouse: Warehouse
    run: Run
    dry_run: bool = False
    bronze_format: FileFormat = PARQUET

    def land(
        self, feed: Feed, records_df: DataFrame, load_day: Column | None = None
    ) -> IngestResult:
        """Validate each record and write it to either bronze or quarantine.

        ``load_day`` defaults to the run date; pass an expression over ``raw_record`` to derive it
        per record. There is no shuffle, and ``records_df`` is scanned a second time only if some
        records are rejected. For Parquet, rescanning is cheaper than caching; inputs that are
        expensive to compute should be cached first.
        """
        validation = feed.judge(records_df, self.run.now)
        if self.dry_run:
            # Safe to collect: n contract fields give at most 2**n groups, regardless of row count.
            outcomes = dict(validation.rows.groupBy("failed_fields").count().collect())
            extracted_count = sum(outcomes.values())
            valid_count = outcomes.get("", 0)
            return IngestResult(
                feed.name, extracted_count, valid_count, outcomes=outcomes
            )

        run = self.run
        bronze = self.warehouse.bronze
        quarantine = self.warehouse.quarantine
        load_day_col = (lit(run.day) if load_day is None else load_day).alias(
            "load_day"
        )
        metrics = count("*").alias("extracted"), count_if(is_valid()).alias("valid")
        observation = Observation()
        observed = replace(
            validation, rows=validation.rows.observe(observation, *metrics)
        )
        sample_validity = {
            valid
            for (valid,) in validation.rows.select(is_valid()).take(
                _INITIAL_SAMPLE_SIZE
            )
        }
        none_valid = (
            True not in sample_validity and validation.rows.filter(is_valid()).isEmpty()
        )

        def write_bronze() -> tuple[int, dict[str, int]]:
            valid_df = observed.accepted(run, load_day_col)
            loaded = bronze.land(
                feed.name, valid_df, run.run_id, self.bronze_format, none_valid
            )
            counts = (
                validation.rows.agg(*metrics).first().asDict()
                if none_valid
                else observation.get
            )
            return loaded, counts

        def write_quarantine(all_valid: bool = False) -> int:
            invalid_df = validation.rejected(run, load_day_col)
            return quarantine.land(
                feed.name, invalid_df, run.run_id, JSON_LINES, all_valid
            )

        if False in sample_validity:
            (loaded, counts), quarantined = self._side_by_side(
                write_bronze, write_quarantine
            )
        else:
            loaded, counts = write_bronze()
            quarantined = write_quarantine(
                all_valid=counts["valid"] == counts["extracted"]
            )
        return IngestResult(feed.name, **counts, loaded=loaded, quarantined=quarantined)

    def land_inbox(self, inbox: Inbox, counts: RunCounts) -> list[IngestResult]:
        """Ingest the four sources concurrently, updating ``counts`` as each one finishes."""
        counts_lock = Lock()

        def record_result(result: IngestResult) -> IngestResult:
            if result.warning:
                logger.warning("%s: %s", result.source, result.warning)
            with counts_lock:
                counts.records_extracted += result.extracted
                counts.records_validated += result.valid
                counts.records_loaded += result.loaded
                counts.records_quarantined += result.quarantined
            return result

        return self._side_by_side(
            lambda: record_result(self._land_rates(inbox)),
            lambda: record_result(self._land_records(ORDERS, inbox, inbox.orders)),
            lambda: record_result(
                self._land_records(CUSTOMERS, inbox, inbox.customers)
            ),
            lambda: record_result(self._land_files(inbox.supplier_files)),
        )

    def _land_records(self, feed: Feed, inbox: Inbox, path: str | None) -> IngestResult:
        if path is None:
            return IngestResult(feed.name)
        return self.land(feed, self._read(inbox, path, feed.sent_schema))

    def _land_rates(self, inbox: Inbox, skip_corrupt: bool = False) -> IngestResult:
        if inbox.rate_payloads is None:
            return IngestResult(RATES.name)
        try:
            payloads_df = self._read(
                inbox, inbox.rate_payloads, RATE_PAYLOADS, skip_corrupt
            )
            quotes_df = extract_rate_quotes(payloads_df, inbox.invert_quotes)
            with cached(quotes_df):
                return self.land(RATES, quotes_df)
        except (PySparkException, Py4JJavaError) as error:
            error_match = _READ_ERROR_PATTERN.search(str(error))
            if not error_match:
                raise
        if skip_corrupt or error_match[1] == "PATH_NOT_FOUND":
            return IngestResult(RATES.name, warning=error_match[0])
        return replace(
            self._land_rates(inbox, skip_corrupt=True), warning=error_match[0]
        )

    def _land_files(self, folder: DropFolder | None) -> IngestResult:
        """Ingest all new files, marking them as processed only after their rows are written."""
        warehouse = self.warehouse
        run_id = self.run.run_id
        if folder is None:
            return IngestResult(CATALOG.name)
        if not self.dry_run and warehouse.manifest.has_recorded(run_id):
            # A previous attempt completed this step, and its files may no longer be in the folder.
            zone_dfs = (
                CATALOG.landed(warehouse, run_id),
                CATALOG.quarantined(warehouse, run_id),
            )
            loaded, quarantined = (df.count() for df in zone_dfs)
            extracted = (
                warehouse.file_headers.batch(run_id)
                .read()
                .agg(F.sum("data_rows"))
                .first()[0]
            )
            return IngestResult(
                CATALOG.name, extracted or 0, loaded, loaded, quarantined
            )

        chunks_df = checkpoint(
            read_file_chunks(warehouse.manifest.unprocessed(folder.listing(), run_id))
        )
        result, incomplete_file_count = self._side_by_side(
            lambda: self.land(CATALOG, parse_lines(chunks_df)),
            lambda: self._report_headers(
                audit_headers(chunks_df, folder.expected_columns)
            ),
        )
        if not self.dry_run:
            warehouse.manifest.record(
                warehouse.file_headers.batch(run_id).read(), run_id
            )
        warning = (
            f"files that lack expected columns: {incomplete_file_count}"
            if incomplete_file_count
            else None
        )
        return replace(result, warning=warning)

    def _report_headers(self, header_audit_df: DataFrame) -> int:
        """Write the header audit (except on a dry run) and count the files with missing columns."""
        if not self.dry_run:
            report_batch = self.warehouse.file_headers.batch(self.run.run_id)
            report_batch.replace(
                header_audit_df.withColumn("pipeline_run_id", lit(self.run.run_id))
            )
            header_audit_df = report_batch.read()
        return header_audit_df.filter(col("missing_columns") != "").count()

    def _read(
        self, inbox: Inbox, path: str, schema: StructType, skip_corrupt: bool = False
    ) -> DataFrame:
        reader = self.warehouse.spark.read.option("ignoreCorruptFiles", skip_corrupt)
        records_df = reader.schema(schema).parquet(path)
        if inbox.received_from is not None:
            records_df = records_df.filter(col("received_at") >= inbox.received_from)
        if inbox.received_before is not None:
            records_df = records_df.filter(col("received_at") < inbox.received_before)
        return records_df

    def _side_by_side(self, *steps: Callable) -> list:
        return run_concurrently(self.warehouse.spark, lambda step: step(), steps)


def count_landed_per_file(warehouse: Warehouse) -> DataFrame:
    """Return the missing columns and bronze and quarantine row counts per supplier file read."""
    report_df = warehouse.file_headers.read().drop("data_rows")
    zone_dfs = {
        "loaded": CATALOG.landed(warehouse),
        "quarantined": CATALOG.quarantined(warehouse).select("raw_record.source_file"),
    }
    for zone, df in zone_dfs.items():
        counts_df = df.groupBy("source_file").count().toDF("file_name", zone)
        report_df = report_df.join(counts_df, "file_name", "left").withColumn(
            zone, zeroifnull(zone)
        )
    return report_df


def count_landed_per_run(warehouse: Warehouse) -> DataFrame:
    """Count the rows actually stored in bronze and quarantine for each audited run and source."""
    group_keys = ["pipeline_run_id", "source"]
    zone_dfs = [
        df.select("pipeline_run_id", lit(feed.name).alias("source"), lit(1).alias(zone))
        for feed in FEEDS
        for zone, df in (
            ("loaded", feed.landed(warehouse)),
            ("quarantined", feed.quarantined(warehouse)),
        )
    ]
    source_col = explode(lit([feed.name for feed in FEEDS]))
    audited_runs_df = (
        get_audit_table(warehouse).read().select("run_id", source_col).toDF(*group_keys)
    )
    return (
        union_all([*zone_dfs, audited_runs_df])
        .groupBy(*group_keys)
        .agg(*[count(zone).alias(zone) for zone in ("loaded", "quarantined")])
    )
