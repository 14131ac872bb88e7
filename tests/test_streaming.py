"""Test streaming jobs with late data, restarts and micro-batch replay after a crash."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlake.plans.ingest import Ingestion
from orderlake.settings import Thresholds
from orderlake.sources.drops import DropFolder
from orderlake.sources.snapshot import TABLES
from orderlake.sources.tables import PartitionedTable
from orderlake.streaming import catalog, facts, feed, winners
from orderlake.streaming.runner import (
    run_available_now,
    split_by_time,
    start_stream,
    read_parquet_stream,
)
from orderlake.validation.feeds import CATALOG, ORDERS
from tests.compare import collect_tuples
from tests.samples import (
    CSV_HEADER,
    RUN,
    TODAY,
    crash,
    list_data_files,
    make_df,
    march,
    models,
    make_order,
    make_order_record,
    write_table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a new input file and runs a job from its checkpoint."""
    input_dir = tmp_path / "inbox"

    def write_and_process(job, table_name, rows):
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        stream_df = read_parquet_stream(spark, str(input_dir), TABLES[table_name])
        run_available_now(job(stream_df), warehouse.stream_progress("job"))

    return write_and_process


@contextmanager
def dying_after(owner, method):
    """Inject a failure after the sink writes a micro-batch but before Spark commits it."""
    original_write = getattr(owner, method)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            owner,
            method,
            lambda *args, **kwargs: crash(original_write(*args, **kwargs)),
        )
        yield


@contextmanager
def dying_with_days_wiped():
    """Inject a failure after a merge clears the date partitions it is about to rewrite."""
    original_replace = PartitionedTable.replace_partitions

    def truncate_and_fail(self, rows, partitions):
        crash(original_replace(self, rows.filter("order_id < 0"), partitions))

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace_partitions", truncate_and_fail)
        yield


def read_swap_order_ids(warehouse):
    pending_files = Path(warehouse.root).glob("*/_pending/*/*/part-*")
    return sorted(
        order_id
        for path in pending_files
        for order_id in pq.read_table(path)["order_id"].to_pylist()
    )


def version(order_id, updated_on, operation="U", placed_on=1, **overrides):
    timestamps = {"updated_at": march(updated_on), "order_date": march(placed_on)}
    return make_order(order_id, cdc_operation=operation, **timestamps, **overrides)


def make_fact_builder(spark):
    return facts.Pricing(lambda: models(spark).stg_exchange_rates, TODAY)


def test_order_ingestion_is_idempotent_on_batch_replay(warehouse, deliver):
    def job(records_df):
        return feed.land_orders(records_df, warehouse, now=RUN.now)

    with dying_after(Ingestion, "land"):
        deliver(
            job,
            "order_feed",
            [make_order_record(1), make_order_record(2, quantity="0")],
        )
    deliver(job, "order_feed", [make_order_record(3, received_at=march(4))])
    landed_df = warehouse.bronze.read_with_origin(ORDERS.name, ORDERS.bronze_schema)
    assert collect_tuples(landed_df, "record_id", "load_day") == [
        (1, TODAY),
        (3, date(2026, 3, 4)),
    ]
    assert collect_tuples(ORDERS.quarantined(warehouse), "raw_record.record_id") == [
        (2,)
    ]


def test_changes_are_deduplicated_across_batches_regardless_of_formatting(
    warehouse, deliver
):
    def job(records_df):
        return feed.deduplicate_changes(records_df, warehouse, now=RUN.now)

    with dying_after(PartitionedTable, "append_batch"):
        deliver(
            job,
            "order_feed",
            [make_order_record(1), make_order_record(2, order_id="1")],
        )
    equivalent_fields = {
        "order_id": "+1",
        "cdc_operation": "I",
        "updated_at": "2026-03-31T13:00:00+01:00",
    }
    deliver(
        job,
        "order_feed",
        [
            make_order_record(3, **equivalent_fields),
            make_order_record(4, **equivalent_fields, quantity="3"),
        ],
    )
    deliver(job, "order_feed", [make_order_record(5, quantity="invalid")])
    changes_df = feed.get_distinct_changes_table(warehouse).read()
    assert collect_tuples(changes_df, "order_id", "quantity", "batch") == [
        (1, 2, 0),
        (1, 3, 1),
    ]


def test_late_rejected_record_triggers_alert_for_its_hourly_window(
    spark, warehouse, tmp_path
):
    def write_input_file(filename, *records):
        write_table(tmp_path / "inbox" / filename, "order_feed", list(records))

    write_input_file(
        "first",
        make_order_record(1, received_at=march(1), quantity="0"),
        make_order_record(2),
    )
    records_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), TABLES["order_feed"], max_batch_bytes=1
    )
    job = feed.watch_rejects(
        records_df, warehouse, Thresholds(hourly_rejects=1), RUN.now
    )
    run_available_now(job, warehouse.stream_progress("job"))

    write_input_file(
        "late",
        make_order_record(3, received_at=march(1).replace(minute=59), quantity="0"),
    )
    query = start_stream(job, warehouse.stream_progress("job"), every="1 second")
    query.processAllAvailable()
    query.stop()
    assert collect_tuples(feed.get_hourly_rejects_table(warehouse).read()) == [
        (march(1), 2, 2, 1.0, True),
        (march(31), 1, 0, 0.0, False),
    ]


def test_stale_version_does_not_undelete_or_overwrite_order(spark, warehouse, deliver):
    def job(changes_df):
        return facts.merge_facts(changes_df, warehouse, make_fact_builder(spark))

    initial_changes = [
        version(1, 5, "D"),
        version(2, 5, "D"),
        version(3, 5),
        version(4, 5),
        version(5, 5),
    ]
    deliver(job, "raw_orders", initial_changes)
    late_changes = [version(1, 4, "I"), version(2, 6, "I"), version(3, 4, quantity=9)]
    with dying_after(PartitionedTable, "replace_partitions"):
        deliver(job, "raw_orders", [*late_changes, version(4, 6, placed_on=2)])
    deliver(job, "raw_orders", [version(5, 6, "D", placed_on=9)])
    assert collect_tuples(
        warehouse.fact.read(), "order_id", "date_key", "quantity"
    ) == [
        (2, 20260301, 2),
        (3, 20260301, 2),
        (4, 20260302, 2),
    ]


def test_batch_facts_are_written_once_and_restored_on_replay(spark, warehouse, deliver):
    def job(changes_df):
        return facts.merge_facts(changes_df, warehouse, make_fact_builder(spark))

    deliver(
        job, "raw_orders", [version(1, 1), version(2, 1), version(3, 1, placed_on=2)]
    )
    batch = [
        version(2, 2, quantity=9),
        version(3, 2, placed_on=3),
        version(4, 2, placed_on=3),
    ]
    with dying_with_days_wiped():
        deliver(job, "raw_orders", batch)
    assert read_swap_order_ids(warehouse) == [1]
    deliver(job, "raw_orders", [make_order(4, updated_at=march(3), order_date=None)])
    assert collect_tuples(
        warehouse.fact.read(), "order_id", "date_key", "quantity"
    ) == [
        (1, 20260301, 2),
        (2, 20260301, 9),
        (3, 20260303, 2),
    ]
    assert not Path(warehouse.stream_progress("job"), "state").exists()


def test_latest_versions_are_preserved_across_compaction_and_replay(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(winners, "_PARTS_PER_FOLD", 2)
    version_store = winners.LatestVersionStore(spark, str(tmp_path))

    def apply_batch(batch_id, *versions):
        batch_df = make_df(spark, "raw_orders", list(versions))
        with version_store.before(batch_df, batch_id) as previous_df:
            current_df = version_store.add(previous_df.unionByName(batch_df), batch_id)
            return [
                dict(collect_tuples(df, "order_id", "quantity"))
                for df in (previous_df, current_df)
            ]

    assert apply_batch(0, version(1, 5), version(2, 5)) == [{}, {1: 2, 2: 2}]
    for _ in range(2):
        assert apply_batch(1, version(1, 6, quantity=6)) == [{1: 2}, {1: 6}]
    for _ in range(2):
        assert apply_batch(2, version(1, 7, quantity=7)) == [{1: 6}, {1: 7}]
    assert apply_batch(3) == [{}, {}]
    late_changes = version(1, 4, quantity=4), version(2, 4, quantity=4)
    assert apply_batch(4, *late_changes) == [{1: 7, 2: 2}] * 2
    assert {part.name for part in tmp_path.iterdir()} == {"1-0", "1-1", "2-0", "4-0"}


def test_store_revenue_is_retracted_from_old_month_despite_crash(
    spark, warehouse, deliver
):
    def job(changes_df):
        return facts.total_store_revenue(
            changes_df, warehouse, make_fact_builder(spark)
        )

    february_order = make_order(1, order_date=march(1).replace(month=2))
    deliver(job, "raw_orders", [february_order, version(2, 1), version(3, 1)])
    with dying_after(PartitionedTable, "merge"):
        deliver(job, "raw_orders", [version(1, 2, store_key=None, quantity=None)])
    deliver(job, "raw_orders", [version(3, 2, "D")])
    assert collect_tuples(
        facts.get_store_revenue_table(warehouse).read().drop("month")
    ) == [
        (date(2026, 3, 1), None, 1, None),
        (date(2026, 3, 1), "S-1", 1, 20.0),
    ]


def test_batch_ledger_rows_are_written_once_and_restored_on_replay(
    spark, warehouse, deliver
):
    def job(changes_df):
        return facts.total_store_revenue(
            changes_df, warehouse, make_fact_builder(spark)
        )

    deliver(
        job, "raw_orders", [version(1, 1), version(2, 1), version(3, 1, placed_on=2)]
    )
    with dying_with_days_wiped():
        deliver(
            job, "raw_orders", [version(2, 2, quantity=9), version(3, 2, placed_on=3)]
        )
    assert read_swap_order_ids(warehouse) == [1]
    deliver(job, "raw_orders", [])
    assert collect_tuples(
        facts.get_store_revenue_table(warehouse).read().drop("month")
    ) == [
        (date(2026, 3, 1), "S-1", 2, 110.0),
        (date(2026, 3, 3), "S-1", 1, 20.0),
    ]


@pytest.mark.parametrize("build", [facts.merge_facts, facts.total_store_revenue])
def test_change_rewrites_only_old_and_new_date_partitions(
    spark, warehouse, deliver, build
):
    def run_and_get_rewritten_partitions(*versions):
        files_before = list_data_files(warehouse.root)
        deliver(
            lambda changes_df: build(changes_df, warehouse, make_fact_builder(spark)),
            "raw_orders",
            versions,
        )
        return {
            path.parent.name for path in files_before ^ list_data_files(warehouse.root)
        }

    other_orders = version(2, 1), version(3, 1, placed_on=4)
    run_and_get_rewritten_partitions(
        version(1, 1), version(1, 2, placed_on=2), *other_orders
    )
    date_change = version(1, 3, placed_on=3)
    date_partitions = run_and_get_rewritten_partitions(date_change) - {
        "month=2026-03-01"
    }
    assert date_partitions == {"order_date=2026-03-02", "order_date=2026-03-03"}
    assert (
        run_and_get_rewritten_partitions(date_change, version(1, 2, quantity=9))
        == set()
    )


def test_future_dated_order_is_deferred_until_its_order_date(
    spark, warehouse, deliver, monkeypatch
):
    def run_on_day(day, *versions):
        monkeypatch.setattr(facts.Pricing, "today", lambda self: date(2026, 3, day))
        builder = facts.Pricing(make_fact_builder(spark).staged_rates)
        deliver(
            lambda changes_df: facts.merge_facts(changes_df, warehouse, builder),
            "raw_orders",
            versions,
        )
        return [
            order_id
            for (order_id,) in collect_tuples(warehouse.fact.read(), "order_id")
        ]

    future_orders = version(2, 1, placed_on=2), version(3, 1, placed_on=2)
    assert run_on_day(1, version(1, 1), *future_orders) == [1]
    assert run_on_day(2, version(3, 2, "D")) == [1, 2]


def test_stale_files_and_invalid_lines_do_not_overwrite_catalog_rows(
    spark, warehouse, tmp_path
):
    drop_folder = DropFolder(spark, str(tmp_path / "drops"))
    (tmp_path / "drops").mkdir()

    def ingest_catalog_file(file_number, *costs):
        lines = [
            f"{product_id},a,b,c,d,7,{cost}"
            for product_id, cost in enumerate(costs, start=1)
        ]
        path = tmp_path / "drops" / f"supplier_catalog_{file_number}.csv"
        path.write_text("\n".join([CSV_HEADER, *lines]))
        job = catalog.maintain_catalog(drop_folder.stream(), warehouse)
        run_available_now(job, warehouse.stream_progress("job"))

    ingest_catalog_file(2, 2, 2)
    with dying_after(PartitionedTable, "replace_partitions"):
        ingest_catalog_file(3, 3, -3)
    ingest_catalog_file(1, 1, 1, 1)
    catalog_df = catalog.get_current_catalog_table(warehouse).read()
    assert collect_tuples(catalog_df, "product_id", "unit_cost") == [
        (1, 3.0),
        (2, 2.0),
        (3, 1.0),
    ]
    assert collect_tuples(CATALOG.quarantined(warehouse), "raw_record.unit_cost") == [
        ("-3",)
    ]

    files_before = list_data_files(catalog.get_current_catalog_table(warehouse).path)
    ingest_catalog_file(0, 9, 9, 9)
    assert (
        list_data_files(catalog.get_current_catalog_table(warehouse).path)
        == files_before
    )
    with pytest.raises(ValueError, match="buckets"):
        catalog.maintain_catalog(drop_folder.stream(), warehouse, buckets=3)


def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark):
    orders = [make_order(day, order_date=march(day)) for day in range(1, 31)] + [
        make_order(0, order_date=None)
    ]
    orders_df = make_df(spark, "raw_orders", orders)
    batches = [
        collect_tuples(batch_df, "order_id")
        for batch_df in split_by_time(orders_df, orders_df.order_date, count=3)
    ]
    assert sum(batches, []) == [(order_id,) for order_id in range(31)]
    assert all(9 <= len(batch) <= 12 for batch in batches)
