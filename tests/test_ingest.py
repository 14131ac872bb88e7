"""Tests for ingestion, the audit table and raw loads. All crashes are simulated."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit

from orderlake.plans.audit import get_audit_table, audited, get_latest_attempts
from orderlake.plans.ingest import (
    Inbox,
    ingest,
    count_landed_per_file,
    count_landed_per_run,
)
from orderlake.plans.raw_loads import (
    append_landed_changes,
    append_new_changes,
    load_run,
    reload_raw_tables,
)
from orderlake.session import setting
from orderlake.sources.drops import DropFolder
from orderlake.sources.progress import FileManifest, Watermarks
from orderlake.sources.tables import Table
from orderlake.sources.warehouse import Warehouse
from orderlake.sources.zones import Zone
from orderlake.validation.feeds import CATALOG, ORDERS
from tests.compare import records, collect_tuples
from tests.samples import (
    CSV_HEADER,
    RUN,
    TODAY,
    crash,
    make_customer_record,
    list_data_files,
    make_df,
    march,
    make_order,
    make_order_record,
    make_payload,
    write_table,
)

SECOND_RUN = replace(RUN, run_id="run-2")


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    """Create an inbox with one valid and one invalid record per source."""
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    (drop_dir / "supplier_catalog_1.csv").write_text(
        f"{CSV_HEADER}\n1,a,b,c,d,7,4.5\n0,a,b,c,d,7,1\n"
    )
    (drop_dir / "supplier_catalog_2.csv").touch()
    orders = [
        make_order_record(1, received_at=march(1)),
        make_order_record(2, quantity="0"),
    ]
    customers = [make_customer_record(1), make_customer_record(2, country="x")]
    payloads = [
        make_payload(1, '{"rates": {"EUR": 1.1, "gbp": 1.3}}'),
        make_payload(2, "<html>"),
    ]
    return Inbox(
        orders=write_table(tmp_path / "orders.parquet", "order_feed", orders),
        customers=write_table(
            tmp_path / "customers.parquet", "customer_feed", customers
        ),
        rate_payloads=write_table(tmp_path / "rates.parquet", "fx_payloads", payloads),
        supplier_files=DropFolder(spark, str(drop_dir)),
    )


def test_every_record_lands_in_exactly_one_zone_and_is_audited(warehouse, inbox):
    results = ingest(warehouse, inbox, RUN)
    assert [
        (result.extracted, result.loaded, result.quarantined) for result in results
    ] == [(2, 1, 1)] * 4
    assert (
        collect_tuples(count_landed_per_run(warehouse), "loaded", "quarantined")
        == [(1, 1)] * 4
    )
    (row,) = records(get_audit_table(warehouse).read())
    assert (row["status"], row["records_extracted"], row["records_loaded"]) == (
        "SUCCESS",
        8,
        4,
    )
    assert (
        row["duration_seconds"] == (row["end_time"] - row["start_time"]).total_seconds()
    )


def test_dry_run_counts_validation_errors_without_writing(warehouse, inbox):
    results = ingest(warehouse, inbox, RUN, dry_run=True)
    invalid_columns = ("currency_code", "quantity", "country", "product_id")
    assert [result.outcomes for result in results] == [
        {"": 1, column: 1} for column in invalid_columns
    ]
    assert not Path(warehouse.root).exists()


def test_small_rate_batch_writes_one_file_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    payloads = [
        make_payload(payload_id, '{"rates": {"EUR": 1.1}}') for payload_id in range(100)
    ]
    path = write_table(tmp_path / "rates.parquet", "fx_payloads", payloads)
    ingest(warehouse, Inbox(rate_payloads=path), RUN)
    assert len(list_data_files(warehouse.bronze.path)) == 1


def test_adjacent_ingestion_windows_do_not_overlap(warehouse, inbox):
    ingest(warehouse, Inbox(inbox.orders, received_before=march(31)), RUN)
    ingest(warehouse, Inbox(inbox.orders, received_from=march(31)), SECOND_RUN)
    assert collect_tuples(ORDERS.landed(warehouse), "record_id", "pipeline_run_id") == [
        (1, "run-1")
    ]
    assert collect_tuples(ORDERS.quarantined(warehouse), "pipeline_run_id") == [
        ("run-2",)
    ]


def test_files_are_ingested_once_and_manifest_includes_empty_files(warehouse, inbox):
    supplier_inbox = Inbox(supplier_files=inbox.supplier_files)
    ingest(warehouse, supplier_inbox, RUN)
    assert ingest(warehouse, supplier_inbox, SECOND_RUN)[3].extracted == 0
    assert collect_tuples(warehouse.manifest.read()) == [
        ("supplier_catalog_1.csv", "run-1"),
        ("supplier_catalog_2.csv", "run-1"),
    ]


def test_rerunning_completed_run_keeps_rows_from_missing_source_files(
    spark, warehouse, inbox
):
    ingest(warehouse, Inbox(supplier_files=inbox.supplier_files), RUN)
    missing_folder = DropFolder(spark, f"{warehouse.root}/no-such-folder")
    assert ingest(warehouse, Inbox(supplier_files=missing_folder), RUN)[3].loaded == 1
    assert CATALOG.landed(warehouse).count() == 1


def test_run_can_be_retried_after_crash_before_manifest_update(
    warehouse, inbox, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FileManifest, "record", crash)
        ingest(warehouse, inbox, RUN)
    assert (CATALOG.landed(warehouse).count(), warehouse.manifest.read().count()) == (
        1,
        0,
    )

    ingest(warehouse, inbox, RUN)
    assert (
        collect_tuples(count_landed_per_run(warehouse), "loaded", "quarantined")
        == [(1, 1)] * 4
    )
    assert collect_tuples(get_audit_table(warehouse).read(), "status") == [
        ("FAILED",),
        ("SUCCESS",),
    ]
    assert collect_tuples(get_latest_attempts(warehouse), "status") == [("SUCCESS",)]


def test_unreadable_rates_are_treated_as_empty_but_unreadable_orders_fail(
    warehouse, inbox, tmp_path
):
    (tmp_path / "corrupt.parquet").write_text("this is no Parquet file")
    for path in ("corrupt.parquet", "missing.parquet"):
        results = ingest(
            warehouse, Inbox(inbox.orders, rate_payloads=str(tmp_path / path)), RUN
        )
        assert [result.extracted for result in results] == [0, 2, 0, 0]
    with pytest.raises(AnalysisException):
        ingest(warehouse, Inbox(str(tmp_path / "missing.parquet")), SECOND_RUN)
    assert collect_tuples(
        get_latest_attempts(warehouse), "run_id", "status", "records_extracted"
    ) == [
        ("run-1", "SUCCESS", 2),
        ("run-2", "FAILED", 0),
    ]


def test_audit_write_failure_does_not_fail_run(warehouse, monkeypatch, caplog):
    monkeypatch.setattr(Table, "append", crash)
    with audited(warehouse, RUN):
        pass
    assert "could not be written to the audit table" in caplog.text


def test_reload_fills_missing_columns_and_skips_unknown_sources(spark, warehouse):
    orders_df = make_df(spark, "raw_orders", [make_order(1)]).withColumn(
        "load_day", lit(TODAY)
    )
    warehouse.bronze.land("orders_cdc", orders_df, "run-1")
    warehouse.bronze.land("misc", orders_df, "run-1")
    orders_df.drop("cdc_operation").write.parquet(
        f"{warehouse.bronze.path}/orders_cdc/very/old/files"
    )
    for _ in range(2):
        assert reload_raw_tables(warehouse.bronze, warehouse) == {"raw_orders": 2}
    assert collect_tuples(warehouse.read_raw("raw_orders"), "cdc_operation") == [
        (None,),
        ("I",),
    ]


def test_changes_after_watermark_are_appended_exactly_once_despite_crash(
    spark, warehouse, monkeypatch
):
    def make_changes_df(*rows):
        return make_df(spark, "raw_orders", rows)

    first_order = make_order(1, order_date=march(10))
    assert append_new_changes(warehouse, make_changes_df(first_order), "run-1") == 1

    second_batch_df = make_changes_df(
        first_order, make_order(2, order_date=march(1), updated_at=march(11))
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Watermarks, "set", crash)
        append_new_changes(warehouse, second_batch_df, "run-2")
    assert [
        append_new_changes(warehouse, second_batch_df, "run-2") for _ in range(2)
    ] == [1, 0]
    assert collect_tuples(warehouse.read_raw("raw_orders"), "order_id") == [(1,), (2,)]
    assert warehouse.watermarks.get("raw_orders") == march(11)


def test_run_is_loaded_once_across_loads_appends_and_reloads(warehouse, inbox):
    ingest(warehouse, Inbox(inbox.orders), RUN)
    load_run(warehouse, RUN.run_id, [ORDERS])
    assert append_landed_changes(warehouse, "append-1") == 0
    reload_raw_tables(warehouse.bronze, warehouse)
    assert load_run(warehouse, RUN.run_id, [ORDERS]) == {"raw_orders": 0}
    assert warehouse.read_raw("raw_orders").count() == 1


def test_dropped_record_causes_count_mismatch(warehouse, inbox, monkeypatch):
    original_land = Zone.land

    def skip_quarantine_write(zone, *args):
        return 0 if zone == warehouse.quarantine else original_land(zone, *args)

    monkeypatch.setattr(Zone, "land", skip_quarantine_write)
    result = ingest(warehouse, Inbox(inbox.orders), RUN)[1]
    assert (result.extracted, result.valid, result.loaded, result.quarantined) == (
        2,
        1,
        1,
        0,
    )


def test_corrupt_rate_file_is_reported_and_valid_files_are_ingested(
    warehouse, tmp_path, monkeypatch
):
    write_table(
        tmp_path / "rates/good.parquet",
        "fx_payloads",
        [make_payload(1, '{"rates":{"EUR":1}}')],
    )
    (tmp_path / "rates/corrupt.parquet").write_text("this is no Parquet file")
    inbox = Inbox(rate_payloads=str(tmp_path / "rates"))
    result = ingest(warehouse, inbox, RUN)[0]
    assert result.loaded == 1 and "corrupt.parquet" in result.warning

    def simulate_executor_loss(*_args):
        raise PySparkException("made-up loss of an executor")

    monkeypatch.setattr(Zone, "land", simulate_executor_loss)
    with pytest.raises(PySparkException, match="executor"):
        ingest(
            warehouse,
            Inbox(rate_payloads=str(tmp_path / "rates/good.parquet")),
            SECOND_RUN,
        )


def test_drop_folder_supports_custom_prefix_and_columns_and_large_files(
    spark, warehouse, tmp_path
):
    for name in ("offer[1]_a.csv", "supplier_catalog_b.csv"):
        (tmp_path / name).write_text(CSV_HEADER + "\n1,a,b,c,d,7,4.5" * 100 + "\n0")
    folder = DropFolder(
        spark, str(tmp_path), "offer[1]_", ("remarks", "brand", "colour")
    )
    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "100"):
        result = ingest(warehouse, Inbox(supplier_files=folder), RUN)[3]
    assert result.warning == "files that lack expected columns: 1"
    assert collect_tuples(count_landed_per_file(warehouse)) == [
        ("offer[1]_a.csv", "run-1", "remarks,colour", 100, 1)
    ]
    assert collect_tuples(warehouse.manifest.read(), "file_name") == [
        ("offer[1]_a.csv",)
    ]
