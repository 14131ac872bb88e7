"""Test reports on a small dataset against hand-calculated values and row order."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from orderlake.models.history import customer_segment_history
from orderlake.reports import customers, health, history, products, sales
from tests.compare import collect_tuples
from tests.samples import (
    TODAY,
    make_catalog_line,
    customer,
    make_df,
    make_load_run,
    march,
    models,
    make_order,
    make_rate,
)

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def utc_datetime(month: int, day: int, hour: int = 12) -> datetime:
    return datetime(2026, month, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def shop(spark):
    """Yield models built from four orders worth 20, 40, 40 and 300 USD."""
    jpy_fields = {
        "currency_code": "JPY",
        "unit_price_local": 150.0,
        "product_id": 3,
        "store_key": "S-2",
    }
    dataset = models(
        spark,
        raw_orders=[
            make_order(
                1, order_date=utc_datetime(1, 5), pipeline_run_id="load-zz-january"
            ),
            *[make_order(2)] * 2,
            make_order(3, customer_id=2, product_id=2),
            make_order(
                4, customer_id=None, order_date=march(29), category=None, **jpy_fields
            ),
        ],
        raw_customers=[
            customer(1),
            *(customer(n, customer_segment=None) for n in (2, 3)),
        ],
        raw_exchange_rates=[make_rate("2026-03-31", 2.0), make_rate("2026-03-01", 1.5)],
        raw_supplier_catalog=[
            make_catalog_line(1),
            make_catalog_line(2, subcategory="Raking"),
        ],
    )
    with dataset.materialized("fact_orders", "dim_products") as materialized:
        yield materialized


def test_daily_reports_sort_by_date_and_only_calendar_includes_days_without_orders(
    shop,
):
    assert sales.daily_revenue(shop.fact_orders).collect() == [
        (date(2026, 1, 5), 20.0, 1),
        (date(2026, 3, 29), 300.0, 1),
        (TODAY, 80.0, 2),
    ]
    calendar_df = sales.sales_calendar(shop.fact_orders, shop.dim_date, TODAY)
    last_days_df = calendar_df.filter("date_key > 20260328")
    assert collect_tuples(
        last_days_df, "day_of_month", "day_name", "week_of_year", "orders", "revenue"
    ) == [
        (29, "Sunday", 13, 1, 300.0),
        (30, "Monday", 13, 0, 0.0),
        (31, "Tuesday", 13, 2, 80.0),
    ]


def test_store_currency_and_category_reports_sort_by_revenue_descending(shop):
    facts_df = shop.fact_orders
    assert sales.revenue_by_store(facts_df).collect() == [
        ("S-2", 300.0, 1, 0),
        ("S-1", 100.0, 3, 2),
    ]
    assert sales.revenue_by_currency(facts_df).collect() == [
        ("JPY", 300.0, 1),
        ("EUR", 60.0, 3),
    ]
    assert products.revenue_by_category(facts_df, shop.dim_products).collect() == [
        ("Uncategorized", 300.0, 1, 0),
        ("Garden", 100.0, 3, 2),
    ]


def test_category_and_segment_summaries_sort_by_count_descending(shop):
    summary_df = products.catalog_summary(shop.dim_products)
    assert summary_df.collect() == [("Garden", 2, 1, 2), ("Uncategorized", 1, 0, 1)]
    segments_df = customers.customer_segments(shop.dim_customers)
    assert segments_df.collect() == [("Unknown", 2), ("Bronze", 1)]


def test_country_missing_from_lookup_defaults_to_unknown(spark, shop):
    def collect_region_revenue(country_code):
        lookup_rows = [
            {"country_code": country_code, "country_name": "Xand", "region": "North"}
        ]
        regions_df = make_df(spark, "country_regions", lookup_rows)
        return customers.revenue_by_region(
            shop.spending, shop.dim_customers, regions_df
        ).collect()

    assert collect_region_revenue("XA") == [("North", "Xand", 3, 3, 100.0)]
    assert collect_region_revenue("XB") == [("Unknown", "Unknown", 3, 3, 100.0)]


def test_cohort_retention_is_measured_from_first_order_month(shop):
    assert collect_tuples(customers.cohort_retention(shop.fact_orders)) == [
        (JANUARY, 0, 1, 1, 1.0, 20.0),
        (JANUARY, 2, 1, 1, 1.0, 40.0),
        (MARCH, 0, 1, 1, 1.0, 40.0),
    ]


def test_warehouse_health_reports(shop):
    first_date = date(2026, 1, 5)
    assert health.data_freshness(shop.fact_orders).collect() == [
        (TODAY, first_date, 2, 4)
    ]
    assert health.fx_coverage(shop.stg_exchange_rates).collect() == [(2, MARCH, TODAY)]
    assert health.run_history(shop.fact_orders).collect() == [
        ("load-zz-january", "load-zz-", 1, first_date, first_date),
        ("load-a", "load-a", 3, date(2026, 3, 29), TODAY),
    ]
    assert dict(
        collect_tuples(health.layer_row_counts(shop), "layer", "row_count")
    ) == {
        "raw_orders": 5,
        "stg_orders": 4,
        "stg_customers": 3,
        "stg_products": 3,
        "stg_exchange_rates": 2,
        "fact_orders": 4,
        "dim_customers": 3,
        "dim_products": 3,
        "dim_date": 1_826,
        "dim_currency": 1,
    }


def test_month_close_includes_only_rows_loaded_by_close_date(spark):
    def make_version(
        order_id, run_id, updated_at, order_date=utc_datetime(1, 9), **overrides
    ):
        timestamps = {"order_date": order_date, "updated_at": updated_at}
        return make_order(order_id, pipeline_run_id=run_id, **timestamps, **overrides)

    orders = [
        make_version(order_id, "just-in-time", utc_datetime(1, 10))
        for order_id in (1, 2, 3, 4)
    ]
    orders += [
        make_version(1, "too-late", utc_datetime(1, 9), quantity=9),
        make_version(2, "too-late", utc_datetime(1, 11), quantity=3),
        make_version(3, "too-late", utc_datetime(1, 11), cdc_operation="D"),
        make_version(4, "unlogged", utc_datetime(3, 1), order_date=utc_datetime(2, 3)),
        make_version(5, "too-late", utc_datetime(1, 10)),
        make_version(6, "unlogged", None, order_date=utc_datetime(3, 2)),
    ]
    runs = [
        make_load_run("just-in-time", utc_datetime(2, 1, 23), "FAILED"),
        make_load_run("too-late", utc_datetime(2, 2, 0)),
    ]
    dataset = models(spark, raw_orders=orders)
    inputs = (
        dataset.raw_orders,
        make_df(spark, "load_runs", runs),
        dataset.stg_exchange_rates,
    )
    assert collect_tuples(history.reconcile_month_close(*inputs, TODAY)) == [
        (JANUARY, "added", 1, 0.0, 20.0),
        (JANUARY, "changed", 1, 20.0, 30.0),
        (JANUARY, "removed", 2, 40.0, 0.0),
        (JANUARY, "unchanged", 1, 20.0, 20.0),
        (FEBRUARY, "unchanged", 1, 20.0, 20.0),
    ]


def test_segment_is_effective_from_its_load_timestamp(spark):
    customer_versions = [
        customer(1),
        customer(1, customer_segment="Gold", pipeline_run_id="load-b"),
    ]
    runs_df = make_df(
        spark,
        "load_runs",
        [make_load_run("load-a", march(2)), make_load_run("load-b", march(4))],
    )
    orders = [
        *(make_order(day, order_date=march(day)) for day in (1, 2, 3, 4)),
        make_order(5, customer_id=None),
    ]
    dataset = models(spark, raw_orders=orders, raw_customers=customer_versions)
    segment_history_df = customer_segment_history(dataset.raw_customers, runs_df)
    revenue_df = history.revenue_by_historical_segment(
        dataset.stg_orders, dataset.stg_exchange_rates, segment_history_df
    )
    assert collect_tuples(revenue_df.drop("order_month")) == [
        ("Bronze", "Gold", 2, 1, 40.0),
        ("Gold", "Gold", 1, 1, 20.0),
        ("Unknown", "Gold", 1, 1, 20.0),
        ("Unknown", "Unknown", 1, 0, 20.0),
    ]
