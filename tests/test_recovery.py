"""Test recovery of killed runs and backfills of late-arriving rates. All crashes are simulated."""

from __future__ import annotations

from dataclasses import replace

import pytest

from orderlake.plans.audit import get_audit_table, audited, get_latest_attempts
from orderlake.plans.backfill import backfill_rates
from orderlake.plans.daily import run_daily
from orderlake.plans.ingest import Inbox, Ingestion
from orderlake.plans.raw_loads import append_landed_changes, load_run, reload_raw_tables
from orderlake.plans.recovery import count_order_rows_per_run, recover_unfinished_runs
from orderlake.plans.repairs import roll_back_failed_runs
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.validation.feeds import ORDERS
from tests.compare import collect_tuples
from tests.samples import (
    RUN,
    crash,
    list_data_files,
    make_df,
    march,
    models,
    make_order,
    make_order_record,
    make_payload,
    make_rate,
    write_table,
)

KILLED_RUN = replace(RUN, run_id="killed")


@pytest.fixture
def after_a_kill(spark, warehouse):
    """Return a warehouse where one run loaded order 1 and another was killed after loading order 2."""

    def load_order(run, record_id):
        records_df = make_df(spark, "order_feed", [make_order_record(record_id)])
        Ingestion(warehouse, run).land(ORDERS, records_df)
        load_run(warehouse, run.run_id, [ORDERS])

    with audited(warehouse, RUN):
        load_order(RUN, 1)
    with pytest.raises(KeyboardInterrupt), audited(warehouse, KILLED_RUN):
        load_order(KILLED_RUN, 2)
        raise KeyboardInterrupt
    return warehouse


def test_killed_run_has_running_status_and_rollback_removes_its_rows(after_a_kill):
    runs_df = get_latest_attempts(after_a_kill)
    assert collect_tuples(runs_df.filter("end_time IS NULL"), "run_id", "status") == [
        ("killed", "RUNNING")
    ]
    effects_df = roll_back_failed_runs(
        after_a_kill, after_a_kill.read_raw("raw_orders"), runs_df, RUN
    )
    assert collect_tuples(effects_df, "order_id", "effect") == [(2, "removed")]


@pytest.mark.parametrize("reloaded", [False, True])
def test_recovery_is_crash_safe_and_idempotent(after_a_kill, monkeypatch, reloaded):
    warehouse = after_a_kill
    if reloaded:
        reload_raw_tables(warehouse.bronze, warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "replace", crash)
        recover_unfinished_runs(warehouse)
    assert collect_tuples(recover_unfinished_runs(warehouse), "run_id") == [("killed",)]
    assert collect_tuples(count_order_rows_per_run(warehouse)) == [
        ("killed", "FAILED", True, 0, 1),
        ("run-1", "SUCCESS", True, 1, 0),
    ]
    assert get_audit_table(warehouse).read().count() == 2

    files_before = list_data_files(warehouse.root)
    assert recover_unfinished_runs(warehouse).count() == 0
    assert list_data_files(warehouse.root) == files_before


def test_later_loads_do_not_restore_rolled_back_rows(after_a_kill):
    warehouse = after_a_kill
    successful_batch_files = list_data_files(
        warehouse.raw("raw_orders").batch(RUN.run_id).path
    )
    recover_unfinished_runs(warehouse)
    assert (
        list_data_files(warehouse.raw("raw_orders").batch(RUN.run_id).path)
        == successful_batch_files
    )

    assert load_run(warehouse, KILLED_RUN.run_id, [ORDERS]) == {"raw_orders": 0}
    assert append_landed_changes(warehouse, "append-1") == 0
    assert reload_raw_tables(warehouse.bronze, warehouse) == {"raw_orders": 1}
    with pytest.raises(ValueError, match="withdrawn"):
        run_daily(warehouse, Inbox(), KILLED_RUN)


def test_rate_backfill_revalues_orders_when_retried_after_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    existing_rates = [make_rate("2026-03-02", 1.5), make_rate("2026-03-03", 3.0)]
    orders = [make_order(day, order_date=march(day)) for day in (1, 2, 3, 4)]
    warehouse.raw("raw_exchange_rates").replace(
        make_df(spark, "raw_exchange_rates", existing_rates)
    )
    warehouse.fact.replace(
        models(spark, raw_orders=orders, raw_exchange_rates=existing_rates).fact_orders
    )
    payloads = [
        make_payload(
            day,
            f'{{"timestamp": {march(day).timestamp():.0f}, "rates": {{"EUR": {quote}}}}}',
        )
        for day, quote in ((1, 1), (2, 2), (3, 3), (4, 0))
    ]
    path = write_table(tmp_path / "rates.parquet", "fx_payloads", payloads)
    files_before = list_data_files(warehouse.fact.path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_partitions", crash)
        backfill_rates(warehouse, path, RUN)
    corrections_df = backfill_rates(warehouse, path, RUN).drop(
        "currency_code", "order_date"
    )
    assert collect_tuples(corrections_df) == [
        (1, True, 1.0, 20.0, False, 1.0, 20.0),
        (2, False, 1.5, 30.0, False, 2.0, 40.0),
    ]
    assert collect_tuples(
        warehouse.fact.read(), "order_id", "unit_price_usd", "rate_is_stale"
    ) == [
        (1, 10.0, False),
        (2, 20.0, False),
        (3, 30.0, False),
        (4, 10.0, True),
    ]
    assert len(files_before & list_data_files(warehouse.fact.path)) == 2
    assert warehouse.read_raw("raw_exchange_rates").count() == 5
    assert backfill_rates(warehouse, path, replace(RUN, run_id="again")).count() == 0
