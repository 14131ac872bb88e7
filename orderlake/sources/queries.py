"""Queries that run the source readers on a snapshot's files and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.settings import Run
from orderlake.sources.csv_text import audit_headers, parse_lines
from orderlake.sources.payloads import flatten_payloads
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot


def fx_payload_flatten(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return one row per exchange-rate response and currency, with the rate and its inverse."""
    return flatten_payloads(Snapshot(spark, data_dir).read("fx_payloads"))


def csv_drop_scan(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Parse all supplier files into string columns, using each file's own header."""
    return parse_lines(Snapshot(spark, data_dir).supplier_texts())


def csv_header_audit(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Report the missing columns and the number of affected rows for each supplier file."""
    return audit_headers(Snapshot(spark, data_dir).supplier_texts())
