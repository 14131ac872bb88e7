"""End-to-end CLI tests against a small warehouse."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest

from orderlake.cli import main
from orderlake.streaming.feed import get_hourly_rejects_table
from tests.compare import collect_tuples
from tests.samples import (
    make_customer_record,
    march,
    make_order,
    make_order_record,
    make_payload,
    write_export,
    write_table,
)


@pytest.fixture
def command(spark, warehouse):
    def run(job, *options, now="2026-03-31T23:00:00"):
        return main([job, "--warehouse", warehouse.root, "--now", now, *options], spark)

    return run


def test_batch_jobs_run_end_to_end(spark, warehouse, command, tmp_path, capsys):
    records = [make_order_record(1), make_order_record(2, currency_code="eur")]
    orders_path = write_table(tmp_path / "orders.parquet", "order_feed", records)
    customers_path = write_table(
        tmp_path / "customers.parquet", "customer_feed", [make_customer_record(1)]
    )

    assert command("ingest", "--orders", orders_path, "--dry-run") == 0
    assert "'currency_code': 1" in capsys.readouterr().out
    assert command("daily", "--orders", orders_path, "--customers", customers_path) == 0
    for (
        job
    ) in (
        "replay reload append merge repair rollback recover inventory dashboard".split()
    ):
        assert command(job) == 0
    kpis_df = spark.read.parquet(f"{warehouse.root}/reports/revenue_kpis")
    assert collect_tuples(kpis_df, "total_orders", "total_revenue") == [(2, 40.0)]
    assert (
        command("sql", "SELECT name FROM fact_orders NATURAL JOIN stg_customers") == 0
    )
    assert capsys.readouterr().out.count("Ilo Venn") == 2

    payload = make_payload(
        1, f'{{"timestamp": {march(31).timestamp():.0f}, "rates": {{"EUR": 2}}}}'
    )
    rates_path = write_table(tmp_path / "rates.parquet", "fx_payloads", [payload])
    assert (
        command("publish", "--staging-schema", "shop", "--marts-schema", "shop_marts")
        == 0
    )
    assert command("backfill", "--rates", rates_path) == 0
    assert (
        collect_tuples(spark.table("shop_marts.fact_orders"), "total_amount_usd")
        == [(40.0,)] * 2
    )


def test_append_is_idempotent(warehouse, command, tmp_path):
    orders_path = write_table(
        tmp_path / "orders.parquet", "order_feed", [make_order_record(1)]
    )
    assert command("ingest", "--orders", orders_path, "--format", "jsonl") == 0
    assert [command("append"), command("append")] == [0, 0]
    assert warehouse.read_raw("raw_orders").count() == 1


def test_blocked_refresh_exits_with_error(command):
    assert command("refresh") == 1


def test_streams_process_backlog_as_of_current_time(warehouse, command, tmp_path):
    old_order_date = march(1).replace(year=2024)
    write_table(
        tmp_path / "log" / "0.parquet",
        "raw_orders",
        [make_order(1, order_date=old_order_date)],
    )
    future_record = make_order_record(1, order_date="9999-01-01")
    write_table(tmp_path / "feed" / "0.parquet", "order_feed", [future_record])
    assert command("stream", "facts", "--source", str(tmp_path / "log")) == 0
    assert command("stream", "rejects", "--source", str(tmp_path / "feed")) == 0
    assert collect_tuples(warehouse.fact.read(), "date_key") == [(20240301,)]
    assert collect_tuples(
        get_hourly_rejects_table(warehouse).read(), "quarantined"
    ) == [(1,)]


def test_query_writes_output_as_of_current_or_given_time(spark, tmp_path):
    now = datetime.now(UTC)
    cdc_rows = [
        make_order(days, order_date=now + timedelta(days=days)) for days in (0, 2)
    ]
    query_args = [
        "query",
        "stg_orders",
        "--export",
        write_export(tmp_path / "export", raw_orders=cdc_rows),
    ]
    future_args = ["--now", (now + timedelta(days=2)).isoformat()]
    for name, options, expected in (
        ("today", [], [(0,)]),
        ("later", future_args, [(0,), (2,)]),
    ):
        assert (
            main([*query_args, *options, "--output", str(tmp_path / name)], spark) == 0
        )
        assert (
            collect_tuples(spark.read.parquet(str(tmp_path / name)), "order_id")
            == expected
        )
