"""Test the warehouse refresh, daily job, incremental loads, repairs and dashboard."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import coalesce, lit, raise_error

from orderlake.definitions import get_sql_definition
from orderlake.models.staging import get_order_ids_in_date_range
from orderlake.models.star import Models
from orderlake.plans import queries, repairs
from orderlake.plans.audit import get_audit_table
from orderlake.plans.daily import run_daily
from orderlake.plans.dashboard import (
    DASHBOARD_REPORTS,
    DashboardError,
    ensure_published,
    publish_dashboard,
)
from orderlake.plans.fact_loads import load_new_days, merge_recent_changes
from orderlake.plans.ingest import Inbox, Ingestion
from orderlake.plans.refresh import RefreshError, refresh
from orderlake.validation.feeds import CUSTOMERS, ORDERS
from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    get_plan_text,
    collect_tuples,
)
from tests.samples import (
    RUN,
    TODAY,
    customer,
    make_customer_record,
    list_data_files,
    make_df,
    make_load_run,
    march,
    models,
    make_order,
    make_order_record,
    write_table,
)

INITIAL_ORDERS = [make_order(day, order_date=march(day)) for day in (1, 2, 3, 10)]
CHANGES = [
    make_order(2, order_date=march(2), updated_at=march(12), cdc_operation="D"),
    make_order(
        3, order_date=march(3), updated_at=march(12), cdc_operation="U", quantity=5
    ),
    make_order(9, order_date=march(9), updated_at=march(12)),
    make_order(11, order_date=march(11)),
]


def read_fact_quantities(warehouse):
    return dict(collect_tuples(warehouse.fact.read(), "order_id", "quantity"))


def test_blocked_refresh_leaves_marts_unchanged_and_next_refresh_catches_up(
    spark, warehouse
):
    orders = [make_order(day, order_date=march(day)) for day in (28, 29, 31)]

    def refresh_on(day):
        as_of = date(2026, 3, day)
        return refresh(
            warehouse,
            models(spark, as_of, raw_orders=orders, raw_customers=[customer(1)]),
        )

    assert len(refresh_on(28).checks) == 46
    mart_files = list_data_files(f"{warehouse.root}/marts")
    first_day_files = list_data_files(warehouse.fact.path)
    with pytest.raises(RefreshError, match="orders_not_empty") as exc_info:
        refresh_on(30)
    assert exc_info.value.report.assertions is None
    assert list_data_files(f"{warehouse.root}/marts") == mart_files

    refresh_on(31)
    assert list(read_fact_quantities(warehouse)) == [28, 29, 31]
    assert first_day_files < list_data_files(warehouse.fact.path)
    assert spark.table("stg_orders").count() == 3


def test_failed_assertion_fails_daily_run_and_retry_adds_no_duplicates(
    warehouse, tmp_path
):
    records = [
        make_order_record(1),
        make_order_record(2, order_id="1", quantity="9", currency_code="?"),
    ]
    inbox = Inbox(write_table(tmp_path / "orders.parquet", "order_feed", records))
    with pytest.raises(RefreshError, match="no_orphan_orders"):
        run_daily(warehouse, inbox, RUN)
    assert read_fact_quantities(warehouse) == {1: 2}
    fact_files = list_data_files(warehouse.fact.path)

    customers_path = write_table(
        tmp_path / "customers.parquet", "customer_feed", [make_customer_record(1)]
    )
    run_daily(warehouse, replace(inbox, customers=customers_path), RUN)
    assert list_data_files(warehouse.fact.path) == fact_files
    assert warehouse.read_raw("raw_orders").count() == 1
    audit_df = get_audit_table(warehouse).read()
    assert collect_tuples(
        audit_df, "status", "quality_checks_passed", "quality_checks_failed"
    ) == [
        ("FAILED", 44, 2),
        ("SUCCESS", 46, 0),
    ]


def test_daily_run_matches_full_rebuild_including_ingested_rows(spark, exports):
    folder = f"{exports}/sf0.001"
    connection = connect_duckdb(folder)
    ingest_queries = {
        "raw_orders": "ingest_orders",
        "raw_exchange_rates": "ingest_exchange_rates",
    }
    for table, query_name in ingest_queries.items():
        union_sql = f"FROM {table} UNION ALL BY NAME ({get_sql_definition(query_name)})"
        connection.sql(f"CREATE TABLE enlarged_{table} AS {union_sql}")
        connection.sql(f"CREATE OR REPLACE VIEW {table} AS FROM enlarged_{table}")
    result_df = queries.daily_warehouse_run(spark, folder)
    assert_matches_sql(result_df, connection, get_sql_definition("fact_orders"))


def test_daily_load_adds_only_new_days_and_repair_fixes_drift(spark, warehouse):
    for orders in ([], INITIAL_ORDERS, INITIAL_ORDERS + CHANGES):
        load_new_days(warehouse.fact, models(spark, raw_orders=orders))
    expected_df = models(spark, raw_orders=INITIAL_ORDERS + CHANGES).fact_orders
    assert read_fact_quantities(warehouse) == {1: 2, 2: 2, 3: 2, 10: 2, 11: 2}

    unaffected_files = list_data_files(f"{warehouse.fact.path}/order_date=2026-03-01")
    drift_df = repairs.repair_fact_drift(warehouse, expected_df, "repair-1")
    assert collect_tuples(warehouse.fact.read()) == collect_tuples(expected_df)
    assert (
        list_data_files(f"{warehouse.fact.path}/order_date=2026-03-01")
        == unaffected_files
    )
    assert repairs.repair_fact_drift(warehouse, expected_df, "repair-2").count() == 0
    assert collect_tuples(
        drift_df, "order_id", "action", "stored_amount", "correct_amount"
    ) == [
        (2, "delete", 20.0, None),
        (3, "update", 20.0, 50.0),
        (9, "insert", None, 20.0),
    ]


def test_merge_upserts_late_changes_and_watermark_ignores_future_timestamps(
    spark, warehouse
):
    merge_recent_changes(warehouse, models(spark, raw_orders=INITIAL_ORDERS))
    assert warehouse.watermarks.get("fact_orders") == march(10)
    future_change = make_order(
        20, order_date=march(4), updated_at=march(1).replace(year=2098)
    )
    for _ in range(2):
        merge_recent_changes(
            warehouse,
            models(spark, raw_orders=[*INITIAL_ORDERS, *CHANGES, future_change]),
        )
        assert read_fact_quantities(warehouse) == {
            1: 2,
            2: 2,
            3: 5,
            9: 2,
            10: 2,
            11: 2,
            20: 2,
        }
        assert warehouse.watermarks.get("fact_orders") == march(12)


def test_rollback_reports_each_effect_without_losing_rows(spark, warehouse):
    def make_bad_run_order(order_id, operation, hour=13):
        updated_at = march(31, hour)
        return make_order(
            order_id,
            cdc_operation=operation,
            updated_at=updated_at,
            pipeline_run_id="bad",
        )

    good_rows = [
        make_order(2),
        make_order(3),
        make_order(4),
        make_order(5, pipeline_run_id="unlogged"),
    ]
    bad_rows = [
        make_bad_run_order(1, "I"),
        make_bad_run_order(2, "D"),
        make_bad_run_order(3, "U"),
        make_bad_run_order(4, "U", hour=1),
    ]
    runs = [
        make_load_run("load-a", march(1)),
        make_load_run("bad", march(2), "RUNNING"),
    ]
    effects_df = repairs.roll_back_failed_runs(
        warehouse,
        make_df(spark, "raw_orders", good_rows + bad_rows),
        make_df(spark, "load_runs", runs),
        RUN,
    )
    expected = [(1, "removed"), (2, "restored"), (3, "replaced")]
    assert collect_tuples(effects_df, "order_id", "effect") == expected
    for part, rows in (("kept", good_rows), ("withdrawn", bad_rows)):
        table = repairs.get_rollback_table(warehouse, RUN.run_id, part)
        assert collect_tuples(table.read()) == collect_tuples(
            make_df(spark, "raw_orders", rows)
        )


def test_quarantine_replays_release_each_record_once(spark, warehouse):
    invalid_records = [
        make_order_record(1, currency_code=" eur"),
        make_order_record(2, order_date="2026-04-02"),
        make_order_record(3, store_key=None),
    ]
    Ingestion(warehouse, RUN).land(
        ORDERS, make_df(spark, "order_feed", invalid_records)
    )
    replay_run = replace(RUN, run_id="replay-1", now=RUN.now + timedelta(days=7))
    for _ in range(2):
        result_df = repairs.replay_quarantined_orders(warehouse, replay_run)
    assert collect_tuples(result_df, "failed_before", "released", "currency_code") == [
        ("currency_code", True, "EUR"),
        ("order_date", True, "EUR"),
        ("store_key", False, None),
    ]

    store_key_fix = {"store_key": coalesce("store_key", lit("S-9"))}
    repairs.replay_quarantined_orders(
        warehouse, replace(replay_run, run_id="replay-2"), store_key_fix
    )
    assert collect_tuples(ORDERS.landed(warehouse), "record_id", "pipeline_run_id") == [
        (1, "replay-1"),
        (2, "replay-1"),
        (3, "replay-2"),
    ]


def test_report_overwrites_previous_output_even_if_another_report_fails(
    spark, warehouse
):
    reports = {
        "broken": lambda built_models: built_models.fact_orders.select(
            raise_error(lit("made-up fault"))
        ),
        "daily_revenue": DASHBOARD_REPORTS["daily_revenue"],
    }
    for orders in (INITIAL_ORDERS, [make_order(1)]):
        broken_result, daily_result = publish_dashboard(
            warehouse, models(spark, raw_orders=orders), reports
        )
    with pytest.raises(DashboardError, match="broken: .*made-up fault"):
        ensure_published([broken_result, daily_result])
    assert (daily_result.row_count, daily_result.revenue_total, daily_result.error) == (
        1,
        20.0,
        None,
    )
    stored_df = spark.read.parquet(f"{warehouse.root}/reports/daily_revenue")
    assert collect_tuples(stored_df) == [(TODAY, 20.0, 1)]


def test_incremental_staging_ranks_all_versions_only_for_orders_in_date_range(
    spark, tmp_path
):
    def make_order_versions(order_id, old_date, new_date, operation="U"):
        change_fields = {"updated_at": march(31, 20), "cdc_operation": operation}
        return [
            make_order(order_id, order_date=old_date),
            make_order(order_id, order_date=new_date, **change_fields),
        ]

    midnight = march(30, 0)
    before_midnight = midnight - timedelta(microseconds=1)
    orders = [
        make_order(1, order_date=before_midnight),
        make_order(2, order_date=midnight),
    ]
    orders += make_order_versions(3, march(1), march(31)) + make_order_versions(
        4, march(31), march(1)
    )
    orders += make_order_versions(5, march(31), march(31), "D") + make_order_versions(
        6, march(30), march(31) + timedelta(days=1)
    )
    raw_df = spark.read.parquet(
        write_table(tmp_path / "log.parquet", "raw_orders", orders)
    )

    recent_df = Models(lambda name: raw_df, TODAY).since(midnight.date()).stg_orders
    assert collect_tuples(recent_df, "order_id") == [(2,), (3,)]
    assert "GreaterThanOrEqual(order_id,2)" in get_plan_text(recent_df)
    assert "GreaterThanOrEqual(order_date" in get_plan_text(
        get_order_ids_in_date_range(raw_df, TODAY, TODAY)
    )


def test_blocked_refresh_does_not_stage_full_history(spark, warehouse, monkeypatch):
    monkeypatch.delattr(Models, "materialized")
    with pytest.raises(RefreshError, match="orders_not_empty"):
        refresh(warehouse, models(spark, raw_orders=INITIAL_ORDERS))


def test_customer_replay_fixes_only_country_code_formatting(spark, warehouse):
    records = [
        make_customer_record(n, country=code)
        for n, code in enumerate(["\u00a0xa", "xab", None], 1)
    ]
    Ingestion(warehouse, RUN).land(CUSTOMERS, make_df(spark, "customer_feed", records))
    for _ in range(2):
        result_df = repairs.replay_quarantined_customers(
            warehouse, replace(RUN, run_id="replay-1")
        )
    assert collect_tuples(
        result_df, "record_id", "failed_after", "country", "pipeline_run_id"
    ) == [
        (1, "", "XA", "replay-1"),
        (2, "country", None, None),
        (3, "country", None, None),
    ]
    assert (
        CUSTOMERS.landed(warehouse).count(),
        CUSTOMERS.quarantined(warehouse).count(),
    ) == (1, 3)
