"""Queries that validate an export's source feeds against their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.lookup import join_lookup
from orderlake.settings import Run
from orderlake.sources.csv_text import parse_lines
from orderlake.sources.drops import is_drop_file
from orderlake.sources.payloads import extract_rate_quotes
from orderlake.sources.snapshot import SAMPLE_RUN, Snapshot
from orderlake.validation import review
from orderlake.validation.feeds import CATALOG, CUSTOMERS, ORDERS, RATES


def validate_orders(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the validation status and failed fields of each order record."""
    records = Snapshot(spark, data_dir).read("order_feed")
    return review.get_record_results(ORDERS.judge(records, run.now))


def validate_customers(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the validation status and failed fields of each customer record."""
    records = Snapshot(spark, data_dir).read("customer_feed")
    return review.get_record_results(CUSTOMERS.judge(records, run.now))


def supplier_file_report(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return the rejected line count and failed fields of each non-empty supplier file."""
    lines = parse_lines(Snapshot(spark, data_dir).supplier_texts())
    return review.failures_per_group(CATALOG.judge(lines, run.now), "source_file")


def weekly_quarantine_report(
    spark: SparkSession, data_dir: str, run: Run = SAMPLE_RUN
) -> DataFrame:
    """Return validation failure counts by week, source and field."""
    snapshot = Snapshot(spark, data_dir)
    processed_files = snapshot.read("file_manifest")
    new_files = snapshot.read("supplier_files").join(
        processed_files, "file_name", "left_anti"
    )
    files = new_files.filter(is_drop_file(new_files.file_name))
    arrival_times = files.select("file_name", "received_at").toDF(
        "source_file", "received_at"
    )
    feed_records = (
        (RATES, extract_rate_quotes(snapshot.read("fx_payloads"))),
        (ORDERS, snapshot.read("order_feed")),
        (CUSTOMERS, snapshot.read("customer_feed")),
        (CATALOG, join_lookup(parse_lines(files), arrival_times, "source_file")),
    )
    return review.weekly_failures(
        {feed.name: feed.judge(records, run.now) for feed, records in feed_records}
    )
