"""Tests for the staging, fact, dimension and history models against hand-computed results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from orderlake.models.currency import convert_to_usd, restate_stale_orders
from orderlake.models.dimensions import STORE_LOCATIONS
from orderlake.models.facts import get_customer_keys_per_batch
from orderlake.models.history import customer_segment_history, build_order_history
from orderlake.models.identity import resolve_customer_identities
from orderlake.models.star import Models
from orderlake.schemas import DIMENSIONS, FACT_ORDERS, RAW_TABLES
from orderlake.session import setting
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


def version(order_id, hour, operation, **changes):
    return make_order(
        order_id, updated_at=march(31, hour), cdc_operation=operation, **changes
    )


def test_latest_version_determines_whether_order_is_staged(spark):
    tomorrow = march(31, 0) + timedelta(days=1)
    cdc_rows = [
        *(version(1, 1, "I"), version(1, 2, "U"), version(1, 3, "D")),
        *(version(2, 1, "D"), version(2, 2, "I")),
        *(version(3, 1, "I"), version(3, 2, "U", order_date=tomorrow)),
        *(version(4, 1, "I"), version(4, 2, "U", order_date=None)),
        version(5, 1, "d", order_date=tomorrow - timedelta(microseconds=1)),
        make_order(6, cdc_operation=None),
    ]
    staged_df = models(spark, raw_orders=cdc_rows).stg_orders
    assert collect_tuples(staged_df, "order_id", "cdc_operation", "updated_at") == [
        (2, "I", march(31, 2)),
        (5, "d", march(31, 1)),
        (6, "I", march(31)),
    ]


@pytest.mark.parametrize("seed", range(2))
def test_tie_breaking_is_independent_of_row_order(spark, seed):
    cdc_rows = [
        *(
            version(1, 1, "I", quantity=9),
            version(1, 1, "U", quantity=1),
            version(1, 1, "u"),
        ),
        *(version(2, 1, "U"), version(2, 1, "D")),
        *(
            version(3, 1, "U", customer_id=None, quantity=9),
            version(3, 1, "U", quantity=3),
        ),
        *(
            version(4, 1, "U", product_name="🛒", quantity=4),
            version(4, 1, "U", product_name="ｚ"),
        ),
    ] * 2
    random.Random(seed).shuffle(cdc_rows)
    staged_df = models(spark, raw_orders=cdc_rows).stg_orders
    assert collect_tuples(staged_df, "order_id", "quantity") == [(1, 1), (3, 3), (4, 4)]


def test_customers_are_deduplicated_by_raw_signup_string_before_cleaning(spark):
    customers = [
        customer(1, signup_date="2026-01-01"),
        customer(
            1,
            signup_date="unknown",
            name="\u00a0",
            email=" A@Shop.example",
            country="xb ",
        ),
    ]
    assert collect_tuples(models(spark, raw_customers=customers).stg_customers) == [
        (1, "", "a@shop.example", "Marn", "XB", None, "Bronze")
    ]


def test_orders_join_exchange_rates_on_exact_date(spark):
    rates = [
        make_rate("2026-03-29", 1.08),
        make_rate("2026-03-31", 3.0),
        make_rate(
            "2026-03-31", 1.5, currency_code=" eur", fetched_at="2026-03-31T07:00:00Z"
        ),
        make_rate("2026-03-31", 9.0, currency_code="Eur", fetched_at=None),
        make_rate("2026-03-31", None, currency_code="GBP"),
    ]
    cdc_rows = [
        make_order(1, currency_code="eur\t"),
        make_order(2, order_date=march(30)),
        make_order(3, currency_code="GBP"),
        make_order(4, currency_code=None, quantity=None),
        make_order(5, order_date=march(1).replace(year=2022)),
    ]
    facts_df = models(spark, raw_orders=cdc_rows, raw_exchange_rates=rates).fact_orders
    assert collect_tuples(
        facts_df, "order_id", "total_amount_usd", "rate_is_stale", "date_key"
    ) == [
        (1, 30.0, False, 20260331),
        (2, 20.0, True, 20260330),
        (3, 20.0, True, 20260331),
        (4, None, True, 20260331),
        (5, 20.0, True, None),
    ]


def test_convert_to_usd_handles_any_dataframe_without_join_fanout(spark):
    rates = [
        make_rate("2026-03-31", 2.0),
        make_rate("2026-03-31", 3.0, currency_code="eur"),
    ]
    rates_df = models(spark, raw_exchange_rates=rates).stg_exchange_rates
    fees_df = spark.range(1, 3).toDF("fee")
    currency_code = when(col("fee") == 1, "EUR")
    converted_df = convert_to_usd(
        fees_df, rates_df, col("fee"), currency_code, lit(TODAY), name="fee_usd"
    )
    assert (converted_df.columns, collect_tuples(converted_df)) == (
        ["fee", "fee_usd"],
        [(1, 3.0), (2, 2.0)],
    )


def test_restatement_uses_latest_positive_rate_as_of_order_date(spark):
    rates = [
        make_rate("2026-03-10", 2.0),
        make_rate("2026-03-12", 0.0),
        make_rate("2026-03-20", 5.0),
    ]
    cdc_rows = [make_order(day, order_date=march(day)) for day in (9, 10, 19, 31)]
    star_schema = models(
        spark,
        raw_orders=cdc_rows,
        raw_exchange_rates=[*rates, make_rate("2027-01-01", 7.0)],
    )
    restated_df = restate_stale_orders(
        star_schema.fact_orders, star_schema.stg_exchange_rates, TODAY
    )
    assert collect_tuples(restated_df, "order_id", "rate_age_days", "restated_usd") == [
        (9, None, None),
        (19, 9, 40.0),
        (31, 11, 100.0),
    ]


def test_products_are_deduplicated_in_dimension_but_not_in_staging(spark):
    cdc_rows = [
        version(1, 1, "I", category="Old"),
        version(2, 2, "D", category="Yard"),
        version(3, 3, "I", product_name=None, category="Nameless"),
        make_order(4, product_id=2),
        make_order(5, product_id=None),
    ]
    latest_row = make_catalog_line(
        1, category=None, brand="Aro", source_file="supplier_catalog_2.csv"
    )
    catalog_rows = [
        make_catalog_line(1),
        latest_row,
        make_catalog_line(3),
        make_catalog_line(None),
    ]
    star_schema = models(spark, raw_orders=cdc_rows, raw_supplier_catalog=catalog_rows)
    staged_counts = Counter(
        key for (key,) in collect_tuples(star_schema.stg_products, "product_id")
    )
    assert staged_counts == {1: 6, 2: 1, 3: 1, None: 1}
    assert (
        dict(collect_tuples(star_schema.value_counts("stg_products", "product_id")))
        == staged_counts
    )
    assert collect_tuples(
        star_schema.dim_products, "product_id", "product_name", "category", "brand"
    ) == [
        (1, "Steel Spade", "Yard", "Aro"),
        (2, "Spade", "Garden", None),
        (3, "Steel Spade", "Garden", "Orn"),
    ]


def test_row_count_avoids_join_fanout_for_product_skewed_on_both_sides(spark):
    product_name = col("id").cast("string").alias("product_name")
    skewed_df = spark.range(200_000).select(lit(1).alias("product_id"), product_name)
    star_schema = Models(lambda table_name: skewed_df.to(RAW_TABLES[table_name]), TODAY)
    assert collect_tuples(star_schema.row_count("stg_products")) == [(200_000**2,)]


def test_customers_without_orders_have_zero_totals_and_null_dates(spark):
    cdc_rows = [
        make_order(1, order_date=march(1)),
        make_order(2, order_date=march(21)),
        make_order(3, customer_id=9),
    ]
    customers = [customer(1), customer(2)]
    customers_df = models(
        spark, raw_orders=cdc_rows, raw_customers=customers
    ).dim_customers
    assert collect_tuples(customers_df, "customer_id", *customers_df.columns[7:]) == [
        (1, 2, 40.0, date(2026, 3, 1), date(2026, 3, 21), 10),
        (2, 0, 0.0, None, None, None),
    ]


def test_store_locations_are_evenly_distributed_and_deterministic(spark):
    cdc_rows = [make_order(n, store_key=f" S-{n}") for n in range(500)]
    edge_case_rows = [make_order(500, store_key=None), make_order(501, store_key="\t")]
    stores = collect_tuples(
        models(spark, raw_orders=cdc_rows + edge_case_rows).dim_store
    )
    location_counts = Counter(row[2:] for row in stores)
    assert (
        set(location_counts) == set(STORE_LOCATIONS)
        and min(location_counts.values()) > 70
    )
    assert len(stores) == 501 and all(
        name == f"Store {key}" for key, name, *_ in stores
    )
    assert set(
        collect_tuples(models(spark, raw_orders=cdc_rows[::50]).dim_store)
    ) < set(stores)


def test_marts_match_declared_schemas(spark):
    star_schema = models(spark)
    for name, expected_schema in {"fact_orders": FACT_ORDERS, **DIMENSIONS}.items():
        assert star_schema[name].schema.simpleString() == expected_schema.simpleString()


def test_downstream_models_read_materialized_models(spark):
    with models(spark, raw_orders=[make_order(1)]).materialized(
        "stg_orders"
    ) as star_schema:
        assert (
            set(star_schema.fact_orders.inputFiles())
            == set(star_schema.stg_orders.inputFiles())
            != set()
        )
        assert collect_tuples(star_schema.fact_orders, "order_id") == [(1,)]


@pytest.mark.parametrize("pause", [timedelta(microseconds=1), timedelta(minutes=17)])
def test_order_history_is_contiguous_at_any_update_interval(spark, pause):
    timestamps = [march(1) + pause * step for step in range(400)]
    cdc_rows = [
        make_order(1, updated_at=ts, cdc_operation=op)
        for ts in timestamps
        for op in "IU"
    ]
    cdc_rows += [
        version(2, 1, None),
        version(2, 2, "D"),
        make_order(3, order_date=None),
    ]
    history_df = build_order_history(make_df(spark, "raw_orders", cdc_rows))
    assert collect_tuples(history_df, *history_df.columns[:5], "is_current") == [
        *[
            (1, version_no, start, end, "U", end is None)
            for version_no, (start, end) in enumerate(
                zip(timestamps, [*timestamps[1:], None]), start=1
            )
        ],
        (2, 1, march(31, 1), march(31, 2), "I", False),
        (2, 2, march(31, 2), None, "D", False),
    ]


def test_versions_of_skewed_order_are_numbered_across_partitions(spark):
    cdc_rows = [
        make_order(1, updated_at=march(1) + timedelta(milliseconds=step))
        for step in range(800)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        history_df = build_order_history(make_df(spark, "raw_orders", cdc_rows))
        version_partitions = collect_tuples(
            history_df.select("version_no", spark_partition_id())
        )
    assert [version_no for version_no, _ in version_partitions] == list(range(1, 801))
    assert (
        max(Counter(partition_id for _, partition_id in version_partitions).values())
        <= 400
    )


def test_catalog_staging_trims_strings_and_drops_only_null_product_ids(spark):
    padded_row = make_catalog_line(1, brand="\u00a0Orn\t", category=" ")
    catalog_rows = [padded_row, make_catalog_line(1), make_catalog_line(None)]
    staged_df = models(spark, raw_supplier_catalog=catalog_rows).stg_supplier_catalog
    assert collect_tuples(staged_df, "category", "brand") == [
        ("", "Orn"),
        ("Garden", "Orn"),
    ]


def test_customer_keys_per_batch_are_distinct_and_include_deleted_orders(spark):
    cdc_rows = [
        make_order(1),
        make_order(2),
        make_order(3, customer_id=None),
        make_order(4, pipeline_run_id="load-b"),
    ]
    cdc_rows.append(make_order(5, customer_id=7, cdc_operation="D"))
    customer_keys_df = get_customer_keys_per_batch(
        make_df(spark, "raw_orders", cdc_rows)
    )
    assert collect_tuples(customer_keys_df) == [
        ("load-a", 1),
        ("load-a", 7),
        ("load-b", 1),
    ]


def test_currency_dimension_has_latest_rate_per_normalized_code(spark):
    rates = [
        make_rate("2026-03-01", 1.0),
        make_rate("2026-03-02", 1.2, currency_code=" eur"),
        make_rate("?", 9.0),
    ]
    currencies_df = models(spark, raw_exchange_rates=rates).dim_currency
    assert collect_tuples(currencies_df) == [("EUR", 1.2, march(2).date())]


def test_returning_to_previous_segment_starts_new_period(spark):
    segments = [None, None, "Gold", " Gold", "gold", "Gold", "Unlogged"]
    customers = [
        customer(1, customer_segment=segment, pipeline_run_id=f"load-{day}")
        for day, segment in enumerate(segments, start=1)
    ]
    runs_df = make_df(
        spark,
        "load_runs",
        [make_load_run(f"load-{day}", march(day)) for day in range(1, 7)],
    )
    assert collect_tuples(
        customer_segment_history(make_df(spark, "raw_customers", customers), runs_df)
    ) == [
        (1, 1, None, march(1), march(3), False),
        (1, 2, "Gold", march(3), march(5), False),
        (1, 3, "gold", march(5), march(6), False),
        (1, 4, "Gold", march(6), None, True),
    ]


def test_identity_resolution_links_historical_emails_and_ignores_placeholders(spark):
    customers = [
        customer(customer_id, email=email)
        for customer_id in range(10, 40)
        for email in (
            f"a{customer_id}@shop.example",
            f" A{customer_id + 1}@SHOP.example\t",
        )
    ]
    customers += [
        customer(1, email="n/a"),
        customer(2, email="n/a"),
        customer(3, email=None),
    ]
    identities_df = resolve_customer_identities(
        make_df(spark, "raw_customers", customers)
    )
    assert collect_tuples(identities_df) == [(n, n, 1) for n in (1, 2, 3)] + [
        (n, 10, 30) for n in range(10, 40)
    ]
