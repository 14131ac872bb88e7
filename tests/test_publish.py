"""Test the warehouse's catalog tables and views by querying them from other Spark sessions."""

from __future__ import annotations

from datetime import timedelta

import pytest

from orderlake.models.star import STAGING_MODELS, Models
from orderlake.plans.fact_loads import merge_recent_changes
from orderlake.plans.publish import (
    publish_warehouse,
    profile_published_columns,
    register_warehouse,
)
from orderlake.plans.queries import restore_warehouse
from orderlake.plans.refresh import refresh
from orderlake.schemas import RAW_TABLES
from orderlake.sources.snapshot import Snapshot
from tests.compare import assert_same_rows, records, collect_tuples
from tests.odd_export import write_edge_case_export
from tests.samples import TODAY, customer, make_df, march, make_order, make_rate


@pytest.mark.parametrize("kind", ["ordinary", "odd"])
def test_views_match_staging_models(spark, exports, tmp_path, kind):
    folder = write_edge_case_export(tmp_path) if kind == "odd" else f"{exports}/sf0.001"
    warehouse = restore_warehouse(Snapshot(spark, folder), RAW_TABLES)
    fetch_times = [
        "2026-03-01",
        "2026-03-01 06:00:00.5",
        "2026-03-01T06:00:00-23:30",
        "2026-03-01T06",
    ]
    rates = [
        make_rate(f"1999-01-0{day}", 1.0, fetched_at=time)
        for day, time in enumerate(fetch_times, 1)
    ]
    warehouse.raw("raw_exchange_rates").append(
        make_df(spark, "raw_exchange_rates", rates)
    )
    warehouse.note_refresh(TODAY)
    register_warehouse(warehouse, "views", "view_marts")

    models = Models(warehouse.read_raw, TODAY)
    other_session = spark.newSession()
    for name in STAGING_MODELS:
        assert other_session.table(f"views.{name}").dtypes == models[name].dtypes
        assert_same_rows(
            records(other_session.table(f"views.{name}")), records(models[name])
        )


def test_published_tables_and_views_reflect_refresh_and_merge(spark, warehouse):
    def append_raw(table, *rows):
        warehouse.raw(table).append(make_df(spark, table, rows))

    def read_order_ids(table):
        return [
            order_id
            for (order_id,) in collect_tuples(
                spark.newSession().table(table), "order_id"
            )
        ]

    append_raw("raw_orders", make_order(1, order_date=march(30)), make_order(2))
    append_raw("raw_customers", customer(1))
    publish_warehouse(warehouse, TODAY - timedelta(days=1), "stage", "star")
    profile_df = profile_published_columns(spark.newSession(), "stage", "star")
    assert profile_df.count() == 129
    assert (
        profile_df.filter("object_type = 'view'")
        .select("object_name")
        .distinct()
        .count()
        == 5
    )
    assert ("dim_products", "brand", "table", "string", 1, 1) in collect_tuples(
        profile_df.drop("schema_name")
    )
    assert (
        read_order_ids("stage.stg_orders") == read_order_ids("star.fact_orders") == [1]
    )

    refresh(warehouse, Models(warehouse.read_raw, TODAY))
    append_raw("raw_orders", make_order(3, order_date=march(2)))
    assert (read_order_ids("stage.stg_orders"), read_order_ids("star.fact_orders")) == (
        [1, 2, 3],
        [1, 2],
    )
    merge_recent_changes(warehouse, Models(warehouse.read_raw, TODAY))
    assert read_order_ids("star.fact_orders") == [1, 2, 3]
    register_warehouse(warehouse, "stage", "star")
    assert read_order_ids("star.fact_orders") == [1, 2, 3]


def test_register_warehouse_does_not_drop_existing_managed_table(
    spark, warehouse, tmp_path
):
    spark.sql(f"CREATE SCHEMA taken LOCATION '{tmp_path}/taken'")
    spark.range(3).write.saveAsTable("taken.raw_orders")
    with pytest.raises(ValueError, match="not an external table"):
        register_warehouse(warehouse, "taken", "taken")
    assert spark.table("taken.raw_orders").count() == 3
