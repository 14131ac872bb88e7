"""Test landing zones, tables and watermarks, including write scope and crash recovery."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import dayofmonth, length, lit, raise_error, repeat

from orderlake.schemas import BRONZE_ORDERS, FACT_ORDERS
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.sources.warehouse import Warehouse
from orderlake.sources.zones import JSON_LINES, PARQUET, Zone
from tests.compare import collect_tuples
from tests.samples import TODAY, crash, list_data_files, make_df, march, make_order


def make_bronze_orders_df(spark, rows, load_day=TODAY):
    return make_df(spark, BRONZE_ORDERS, rows).withColumn("load_day", lit(load_day))


def facts(spark, *rows):
    """Build a fact DataFrame from (order ID, day of March, quantity) tuples."""
    records = [
        {"order_id": order_id, "order_date": date(2026, 3, day), "quantity": quantity}
        for order_id, day, quantity in rows
    ]
    return make_df(spark, FACT_ORDERS, records)


def stored(table):
    return collect_tuples(
        table.read().select("order_id", dayofmonth("order_date"), "quantity")
    )


@pytest.mark.parametrize("file_format", [PARQUET, JSON_LINES], ids=lambda fmt: fmt.name)
def test_landing_zone_round_trip_is_lossless(spark, warehouse, file_format):
    rows = [
        make_order(
            2**63 - 1, product_name=' "é"\r\n\u2028🛒\\ ', category="", subcategory=None
        ),
        make_order(
            2, unit_price_local=0.1 + 0.2, updated_at=march(8, 2).replace(microsecond=1)
        ),
        make_order(3, order_date=march(1).replace(year=1500)),
    ]
    assert (
        warehouse.bronze.land(
            "orders", make_bronze_orders_df(spark, rows), "run-1", file_format
        )
        == 3
    )
    landed_df = warehouse.bronze.read_with_origin("orders", BRONZE_ORDERS)
    assert collect_tuples(landed_df, *BRONZE_ORDERS.names) == collect_tuples(
        make_df(spark, BRONZE_ORDERS, rows)
    )
    assert set(collect_tuples(landed_df, "file_format", "load_day")) == {
        (file_format.name, TODAY)
    }


def test_json_lines_keep_nulls_and_are_partitioned_by_source_day_and_run(
    spark, warehouse
):
    warehouse.bronze.land(
        "orders", make_bronze_orders_df(spark, [make_order(1)]), "run-1", JSON_LINES
    )
    (path,) = list_data_files(warehouse.bronze.path)
    assert path.parent == Path("orders/dt=2026-03-31/run=run-1")
    record = json.loads((warehouse.bronze.path / path).read_text())
    assert (record["updated_at"], record["order_date"]) == (
        None,
        "2026-03-31T12:00:00.000000Z",
    )


def test_json_lines_do_not_truncate_large_strings(spark, warehouse):
    orders_df = make_bronze_orders_df(spark, [make_order(1)]).withColumn(
        "category", repeat("category", 4_000_000)
    )
    warehouse.bronze.land("orders", orders_df, "run-1", JSON_LINES)
    landed_df = warehouse.bronze.read("orders", BRONZE_ORDERS)
    assert collect_tuples(landed_df.select(length("category"))) == [(24_000_000,)]


def test_empty_input_creates_nothing(spark, warehouse):
    assert (
        warehouse.bronze.land("orders", make_bronze_orders_df(spark, []), "run-1") == 0
    )
    assert not Path(warehouse.root).exists()
    assert warehouse.bronze.read("orders", BRONZE_ORDERS).count() == 0
    assert warehouse.bronze.inventory().count() == 0


def test_retried_run_overwrites_only_its_own_output(spark, warehouse):
    zone = warehouse.bronze
    zone.land("orders", make_bronze_orders_df(spark, [make_order(1)]), "run-1")
    first_run_files = list_data_files(zone.path)
    zone.land(
        "orders",
        make_bronze_orders_df(spark, [make_order(2)], date(2026, 3, 30)),
        "run-10",
    )
    zone.land("orders", make_bronze_orders_df(spark, [make_order(3)]), "run-10")
    assert collect_tuples(zone.read("orders", BRONZE_ORDERS), "order_id") == [
        (1,),
        (3,),
    ]
    assert collect_tuples(zone.read("orders", BRONZE_ORDERS, "run-1"), "order_id") == [
        (1,)
    ]
    zone.land("orders", make_bronze_orders_df(spark, []), "run-10")
    assert collect_tuples(zone.read("orders", BRONZE_ORDERS), "order_id") == [(1,)]
    assert first_run_files <= list_data_files(zone.path)


def test_inventory_matches_files_on_disk(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "my zone"))
    earlier_day = date(2026, 3, 2)
    zone.land(
        "orders",
        make_bronze_orders_df(spark, [make_order(1)] * 3, earlier_day),
        "run-1",
    )
    zone.land(
        "orders", make_bronze_orders_df(spark, [make_order(2)] * 2), "run-2", JSON_LINES
    )
    zone.land("other", make_bronze_orders_df(spark, [make_order(3)]), "run-2")
    (tmp_path / "my zone" / "orders" / "notes.txt").write_text("not data")

    def get_file_stats(source):
        folder = f"{zone.path}/{source}"
        sizes = [(folder / path).stat().st_size for path in list_data_files(folder)]
        return len(sizes), sum(sizes)

    assert collect_tuples(zone.inventory()) == [
        ("orders", 2, earlier_day, TODAY, 5, *get_file_stats("orders")),
        ("other", 1, TODAY, TODAY, 1, *get_file_stats("other")),
    ]


def test_replace_append_and_named_batches(spark, warehouse):
    table = warehouse.raw("raw_orders")

    def make_orders_df(*order_ids):
        return make_df(
            spark, "raw_orders", [make_order(order_id) for order_id in order_ids]
        )

    assert table.read().count() == 0
    assert (
        table.replace(make_orders_df(1)),
        table.replace(make_orders_df(2, 3)),
        table.append(make_orders_df()),
    ) == (1, 2, 0)
    table.append(make_orders_df(4))
    table.batch("a").replace(make_orders_df(5))
    table.batch("a").replace(make_orders_df(6))
    assert collect_tuples(table.read(), "order_id") == [(2,), (3,), (4,), (6,)]


def test_fact_table_is_partitioned_by_day_and_sorted_by_store_and_product(
    spark, warehouse
):
    rows = [
        {
            "order_id": n,
            "order_date": TODAY,
            "store_key": f"S-{n % 3}",
            "product_id": -n,
        }
        for n in range(30)
    ]
    warehouse.fact.replace(facts(spark, (99, 1, 1)))
    warehouse.fact.replace(make_df(spark, FACT_ORDERS, rows))
    (path,) = list_data_files(warehouse.fact.path)
    assert path.parent.name == "order_date=2026-03-31"
    file_rows = pq.ParquetFile(warehouse.fact.path / path).read().to_pylist()
    sort_keys = [(row["store_key"], row["product_id"]) for row in file_rows]
    assert sort_keys == sorted(sort_keys)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64KB")
    table = Warehouse(session, str(tmp_path)).fact
    orders_df = session.range(0, 100_000, numPartitions=8).toDF("order_id")
    table.replace(orders_df.withColumn("order_date", lit(TODAY)).to(FACT_ORDERS))
    assert len(list_data_files(table.path)) >= 4


def test_merge_moves_rows_clears_emptied_partitions_and_preserves_others(
    spark, warehouse
):
    table = warehouse.fact
    table.replace(facts(spark, (1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 3, 0), (5, 4, 0)))
    unaffected_files = list_data_files(f"{table.path}/order_date=2026-03-01")
    for _ in range(2):
        upserts_df = facts(spark, (2, 5, 9), (3, 3, 9), (6, 6, 9))
        table.merge(upserts_df, "order_id", deletes=facts(spark, (5, 4, 0)))
        assert stored(table) == [(1, 1, 0), (2, 5, 9), (3, 3, 9), (4, 3, 0), (6, 6, 9)]
    assert list_data_files(f"{table.path}/order_date=2026-03-01") == unaffected_files
    assert not list(Path(table.path).parent.glob("_pending/fact_orders/*/"))
    assert table.last_partition() == "2026-03-06"


def test_merge_retry_recovers_from_partial_partition_overwrite(
    spark, warehouse, monkeypatch
):
    table = warehouse.fact
    table.replace(facts(spark, (1, 1, 0), (2, 1, 0), (3, 2, 0)))
    upserts_df = facts(spark, (2, 3, 9), (3, 3, 9))
    original_replace = PartitionedTable.replace_partitions

    def fail_after_partial_write(self, rows, partitions):
        original_replace(self, rows.filter("order_id = 3"), ["2026-03-01"])
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace_partitions", fail_after_partial_write)
        table.merge(upserts_df, "order_id")
    assert stored(table) == [(3, 2, 0), (3, 3, 9)]

    table.merge(upserts_df, "order_id")
    assert stored(table) == [(1, 1, 0), (2, 3, 9), (3, 3, 9)]
    table.merge(facts(spark, (1, 1, 5)), "order_id")
    table.recover()
    assert stored(table) == [(1, 1, 5), (2, 3, 9), (3, 3, 9)]


def test_merge_rewrites_only_changed_partitions_and_lists_only_requested_ones(
    spark, warehouse
):
    table = warehouse.fact
    table.replace(facts(spark, (1, 1, 0), (2, 2, 0), (3, 3, 0)))
    files_before = list_data_files(table.path)
    partitions = ["2026-03-01", "2026-03-02", "2026-03-09"]
    table.merge(facts(spark, (1, 1, 0), (2, 2, 7)), "order_id", partitions=partitions)
    rewritten_files = files_before ^ list_data_files(table.path)
    assert {path.parent.name for path in rewritten_files} == {"order_date=2026-03-02"}
    assert len(table.read_partitions(partitions).inputFiles()) == 2

    table.merge(facts(spark), "order_id", deletes=facts(spark, (3, 3, 0)))
    assert table.last_partition() == "2026-03-02"


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_replace_preserves_existing_rows_and_removes_pending_copy(
    spark, warehouse, partitioned
):
    table = (
        warehouse.fact if partitioned else warehouse.table("marts/plain", FACT_ORDERS)
    )
    table.replace(facts(spark, (1, 1, 0)))
    error_expr = raise_error(lit("made-up fault")).cast("long")
    with pytest.raises(SparkRuntimeException, match="made-up fault"):
        table.replace(table.read().withColumn("quantity", error_expr))
    assert stored(table) == [(1, 1, 0)]
    assert not list(Path(warehouse.root).glob("marts/_pending/*/*/"))


def test_recover_restores_batch_after_interrupted_swap(spark, warehouse, monkeypatch):
    table = warehouse.table("plain", FACT_ORDERS)
    table.batch("a").replace(facts(spark, (1, 1, 0)))
    original_write = Table._write

    def truncate_and_fail(self, rows, mode):
        crash(original_write(self, rows.limit(0), mode))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_write", truncate_and_fail)
        table.batch("a").replace(facts(spark, (2, 1, 0)))
    assert stored(table) == []
    table.recover()
    assert stored(table) == [(2, 1, 0)]


def test_watermark_can_be_inserted_and_rewound_without_affecting_others(warehouse):
    watermarks = warehouse.watermarks
    precise_timestamp = march(8, 2).replace(microsecond=7)
    assert watermarks.get("a") is None
    watermarks.set("a", march(20))
    watermarks.set("b", march(21))
    watermarks.set("a", precise_timestamp)
    assert watermarks.get("a") == precise_timestamp
    assert collect_tuples(watermarks.read()) == [
        ("a", precise_timestamp),
        ("b", march(21)),
    ]
