"""Test report tie-breaking, defaults and subtotals, and compare estimates with exact values."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from orderlake.reports import customers, estimates, health, products, queries, sales
from orderlake.schemas import DIMENSIONS
from tests.compare import get_final_plan, fetch_sql_records, collect_tuples
from tests.samples import (
    TODAY,
    make_catalog_line,
    customer,
    make_df,
    march,
    models,
    make_order,
    make_rate,
)


def test_top_products_groups_and_breaks_ties_by_name(spark):
    orders = [
        make_order(1, product_id=1, product_name="Rake", category=None, quantity=1),
        make_order(2, product_id=2, product_name="Rake", category=None, quantity=1),
        make_order(3, product_id=3, product_name=None),
        make_order(4, product_id=4, product_name="Hoe"),
        make_order(5, product_id=5, product_name="Axe", quantity=None),
        make_order(6, product_id=None, quantity=99),
    ]
    dataset = models(spark, raw_orders=orders)
    assert products.top_products(
        dataset.fact_orders, dataset.dim_products, top=3
    ).collect() == [
        ("Hoe", "Garden", 20.0, 2),
        ("Rake", "Uncategorized", 20.0, 2),
        (None, "Garden", 20.0, 2),
    ]


def test_customer_reports_keep_customers_without_orders_and_drop_unmatched_orders(
    spark,
):
    known_customers = [customer(1), customer(2, name=None, customer_segment=None)]
    orders = [
        make_order(1, customer_id=2),
        make_order(2, customer_id=9),
        make_order(3, customer_id=None),
    ]
    dataset = models(spark, raw_orders=orders, raw_customers=known_customers)
    marts = (dataset.spending, dataset.dim_customers)
    assert customers.top_customers(*marts).collect() == [(2, "Customer #2", 20.0, 1)]
    assert customers.customers_by_country(*marts).collect() == [("XA", 2, 20.0)]
    assert customers.customer_list(*marts).collect() == [
        (2, None, "Marn", "XA", "Unknown", 1, 20.0),
        (1, "Ilo Venn", "Marn", "XA", "Bronze", 0, 0.0),
    ]


def test_supplier_margin_excludes_stale_fx_rates_and_has_null_ratio_for_zero_revenue(
    spark,
):
    dataset = models(
        spark,
        raw_orders=[
            make_order(1),
            make_order(2, currency_code="XTS"),
            make_order(3, product_id=2, unit_price_local=0.0),
        ],
        raw_exchange_rates=[make_rate("2026-03-31", 2.0)],
        raw_supplier_catalog=[
            make_catalog_line(1),
            make_catalog_line(2, supplier_id=None),
        ],
    )
    assert collect_tuples(
        products.supplier_margin(dataset.fact_orders, dataset.dim_products)
    ) == [
        (None, 1, 1, 0.0, 8.0, -8.0, None),
        (7, 1, 1, 40.0, 8.0, 32.0, 0.8),
    ]


def test_rollup_counts_distinct_customers_in_every_subtotal(spark):
    orders = [
        make_order(1),
        make_order(2, product_id=None),
        make_order(3, order_date=march(1).replace(month=1)),
        make_order(4, order_date=march(1).replace(year=2025)),
        make_order(5, customer_id=None),
    ]
    dataset = models(spark, raw_orders=orders)
    rollup_df = sales.revenue_calendar_rollup(
        dataset.fact_orders, dataset.dim_products, dataset.dim_date
    )
    rows = collect_tuples(rollup_df)
    assert len(rows) == 20 and {row[6] for row in rows} == {1}
    assert ("all", None, None, None, None, 5, 1, 10, 100.0) in rows
    assert ("quarter", 2026, 1, None, "Garden", 3, 1, 6, 60.0) in rows


def test_rfm_scores_match_brute_force_ranking(spark):
    rng = random.Random(4)
    edge_values = [0.0, -0.0, -5.0, 1e15, 1e15 + 1, 20.0, 20.004, 20.01]
    customer_rows = [
        {
            "customer_id": customer_id,
            "days_since_last_order": 3,
            "total_orders": rng.choice([1, 1, 1, 2, 900]),
            "lifetime_value_usd": rng.choice([*edge_values, rng.uniform(-100, 100)]),
        }
        for customer_id in range(103)
    ]

    def compute_score(row, measure):
        lower_count = sum(
            round(other[measure], 2) < round(row[measure], 2) for other in customer_rows
        )
        return 1 + 5 * lower_count // len(customer_rows)

    inactive_customer = {"customer_id": -1, "total_orders": 0}
    measures_df = customers.rfm_measures(
        make_df(spark, DIMENSIONS["dim_customers"], [*customer_rows, inactive_customer])
    )
    assert collect_tuples(
        customers.rfm_scores(measures_df), "customer_id", "rfm_code"
    ) == [
        (
            row["customer_id"],
            f"1{compute_score(row, 'total_orders')}{compute_score(row, 'lifetime_value_usd')}",
        )
        for row in customer_rows
    ]


def test_fx_rate_gap_ends_before_next_day_with_rate(spark):
    orders = [make_order(day, order_date=march(day)) for day in (1, 3, 4, 5)]
    facts_df = models(
        spark, raw_orders=orders, raw_exchange_rates=[make_rate("2026-03-04", 1.1)]
    ).fact_orders
    assert collect_tuples(health.fx_rate_gaps(facts_df)) == [
        ("EUR", date(2026, 3, 1), date(2026, 3, 3), 2, 2, 40.0),
        ("EUR", date(2026, 3, 5), date(2026, 3, 5), 1, 1, 20.0),
    ]


def test_reconciliation_detects_duplicate_facts_and_accounts_for_dropped_rows(spark):
    orders = [
        make_order(1),
        make_order(1),
        make_order(2, cdc_operation="D"),
        make_order(3, order_date=None),
    ]
    dataset = models(spark, raw_orders=orders)
    duplicated_df = dataset.fact_orders.union(dataset.fact_orders)
    counts_df = health.dedup_reconciliation(
        dataset.raw_orders, dataset.stg_orders, duplicated_df
    )
    assert collect_tuples(counts_df) == [(4, 1, 2, 1, 3)]
    outcomes_df = health.staging_outcomes(dataset.raw_orders, TODAY)
    assert collect_tuples(outcomes_df) == [("load-a", 4, 1, 1, 1, 0, 1)]


def test_active_customer_estimates_are_within_tolerance_for_large_overlapping_sets(
    spark,
):
    day = floor(col("id") / 8000)
    row_in_day = col("id") % 8000
    orders_df = spark.range(40 * 8000).select(
        lit("S-1").alias("store_key"),
        timestamp_seconds(day * 86_400).alias("order_date"),
        when(row_in_day < 6000, day * 1000 + row_in_day).alias("customer_id"),
    )
    assert collect_tuples(estimates.active_customers(orders_df)) == [
        (
            "S-1",
            date(1970, 1, 1) + timedelta(days=day_offset),
            6000,
            pytest.approx(6000, rel=0.03),
            pytest.approx(6000 + 1000 * min(day_offset, 29), rel=0.03),
        )
        for day_offset in range(40)
    ]


def test_trailing_window_uses_date_range_not_row_count(spark):
    orders = [
        make_order(day, customer_id=day, order_date=march(day)) for day in (1, 30, 31)
    ]
    active_df = estimates.active_customers(models(spark, raw_orders=orders).stg_orders)
    assert [row[-1] for row in collect_tuples(active_df)] == [1, 2, 2]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, exports):
    export_dir = f"{exports}/sf0.01"
    amounts_by_month = defaultdict(list)
    sql = """SELECT order_date, total_amount_usd AS usd
        FROM fact_orders WHERE usd IS NOT NULL ORDER BY usd"""
    for row in fetch_sql_records(export_dir, sql):
        for month in (row["order_date"].replace(day=1), None):
            amounts_by_month[month].append(row["usd"])

    rows = collect_tuples(queries.approx_order_value_quantiles(spark, export_dir))
    assert {row[0]: row[1] for row in rows} == {
        key: len(amounts) for key, amounts in amounts_by_month.items()
    }
    for month, order_count, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in amounts_by_month[month]
            assert (
                bisect_left(amounts_by_month[month], estimate)
                <= (probability + 0.001) * order_count + 1
            )
            assert (
                bisect_right(amounts_by_month[month], estimate)
                >= (probability - 0.001) * order_count - 1
            )


def test_report_without_usd_amounts_skips_exchange_rate_join(spark, exports):
    assert "Join" not in get_final_plan(
        queries.run_history(spark, f"{exports}/sf0.001")
    )
