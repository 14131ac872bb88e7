"""Test data contract validation. The invalid values used here are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql.functions import col, when

from orderlake.schemas import DOUBLE, LONG, RATE_QUOTES, SUPPLIER_LINES, schema
from orderlake.validation.contract import Contract, Field
from orderlake.validation.feeds import CATALOG, CUSTOMERS, ORDERS, RATES
from orderlake.validation.review import failures_per_group, weekly_failures
from tests.compare import get_final_plan, records, collect_tuples
from tests.samples import (
    RUN,
    make_customer_record,
    make_df,
    march,
    make_order,
    make_order_record,
)

LINE = dict(
    product_id="1",
    product_name="Spade",
    category="Garden",
    subcategory="Digging",
    brand="Orn",
    supplier_id="7",
    unit_cost="4.5",
    source_file="a.csv",
)


def assert_failed_fields(spark, feed, valid_record, cases):
    input_df = make_df(
        spark, feed.sent_schema, [valid_record | overrides for overrides, _ in cases]
    )
    failed_fields = [
        row["failed_fields"] for row in records(feed.judge(input_df, RUN.now).rows)
    ]
    assert failed_fields == [expected for _, expected in cases]


def test_order_rules(spark):
    cases = [
        ({}, ""),
        (
            {
                "quantity": " +7.0 ",
                "store_key": "",
                "updated_at": "soon",
                "cdc_operation": "?",
            },
            "",
        ),
        ({"order_date": "2026-04-01T05:29:59+05:30"}, ""),
        ({"order_date": "2026-03-31T23:59:59.000001Z"}, "order_date"),
        ({"order_id": "-1"}, "order_id"),
        ({"quantity": "0"}, "quantity"),
        ({"quantity": "1.5"}, "quantity"),
        ({"unit_price_local": "-5"}, "unit_price_local"),
        ({"unit_price_local": "NaN"}, "unit_price_local"),
        *[
            ({"currency_code": code}, "currency_code")
            for code in ("us", "USDD", "USD\n", " USD")
        ],
        ({"store_key": None}, "store_key"),
        ({"product_id": "x", "customer_id": ""}, "customer_id,product_id"),
    ]
    assert_failed_fields(spark, ORDERS, make_order_record(1), cases)


def test_customer_rules(spark):
    cases = [
        ({"name": " ", "email": "", "signup_date": "never"}, ""),
        ({"name": "", "country": "xa"}, "country,name"),
        ({"customer_id": "0", "city": None}, "city,customer_id"),
    ]
    assert_failed_fields(spark, CUSTOMERS, make_customer_record(1), cases)


def test_catalog_rules(spark):
    cases = [
        ({"unit_cost": "0", "brand": " "}, ""),
        ({"unit_cost": "-0.01"}, "unit_cost"),
        ({"brand": None, "supplier_id": "0"}, "brand,supplier_id"),
    ]
    assert_failed_fields(spark, CATALOG, LINE, cases)


def test_rate_rules_and_default_base_currency(spark):
    quote = {"currency_code": "EUR", "rate_to_usd": 1.08, "rate_date": "2026-01-15"}
    input_df = make_df(spark, RATE_QUOTES, [quote, quote | {"rate_to_usd": 0.0}]).drop(
        "base_currency"
    )
    validated_df = RATES.judge(input_df, RUN.now).rows.select(
        "base_currency", "failed_fields"
    )
    assert collect_tuples(validated_df) == [("USD", ""), ("USD", "rate_to_usd")]


def test_future_date_check_uses_supplied_current_time(spark):
    input_df = make_df(
        spark, "order_feed", [make_order_record(1, order_date="2026-04-03")]
    )
    assert ORDERS.judge(input_df, RUN.now).accepted(RUN).count() == 0
    assert (
        ORDERS.judge(input_df, RUN.now + timedelta(days=7)).accepted(RUN).count() == 1
    )


def test_accepted_records_conform_to_bronze_schema_and_include_run_id(spark):
    input_df = make_df(
        spark,
        "order_feed",
        [make_order_record(1, till_note="gift", updated_at="unreadable")],
    )
    accepted_df = ORDERS.judge(input_df, RUN.now).accepted(RUN)
    assert accepted_df.schema.simpleString() == ORDERS.bronze_schema.simpleString()
    columns = ("quantity", "order_date", "updated_at", "pipeline_run_id")
    assert collect_tuples(accepted_df, *columns) == [(2, march(31), None, "run-1")]


def test_rejected_records_preserve_raw_fields_and_list_all_errors(spark):
    record = make_order_record(1, quantity="many", store_key=None, till_note="gift")
    (rejected,) = records(
        ORDERS.judge(make_df(spark, "order_feed", [record]), RUN.now).rejected(RUN)
    )
    assert record.items() <= rejected["raw_record"].items()
    assert rejected["errors"] == [
        {"field": "quantity", "reason": "must be a whole number above 0"},
        {"field": "store_key", "reason": "is missing"},
    ]
    assert (rejected["contract"], rejected["quarantined_at"]) == (
        "OrderContract",
        RUN.now,
    )


def test_missing_required_column_rejects_records_without_raising(spark):
    input_df = make_df(spark, "order_feed", [make_order_record(1)]).drop(
        "store_key", "updated_at"
    )
    assert collect_tuples(ORDERS.judge(input_df, RUN.now).rows, "failed_fields") == [
        ("store_key",)
    ]


def test_validation_supports_typed_input(spark):
    orders = [
        make_order(1),
        make_order(2, unit_price_local=float("nan")),
        make_order(3),
    ]
    typed_df = make_df(spark, "raw_orders", orders)
    input_df = typed_df.withColumn(
        "quantity", when(col("order_id") == 3, 1.5).otherwise(1e10)
    )
    rows = collect_tuples(
        ORDERS.judge(input_df, RUN.now).rows, "order_id", "quantity", "failed_fields"
    )
    assert rows == [
        (1, 10**10, ""),
        (2, 10**10, "unit_price_local"),
        (3, None, "quantity"),
    ]


def test_custom_rule_returning_null_fails_validation(spark):
    even_field = Field("size", LONG, "even", lambda size: when(size % 2 == 0, True))
    input_df = make_df(spark, schema(size=DOUBLE), [{"size": 2.0}, {"size": 3.0}])
    validated_df = Contract("Sizes", (even_field,)).judge(input_df).rows
    assert collect_tuples(validated_df, "size", "failed_fields") == [
        (2, ""),
        (3, "size"),
    ]


def test_validation_parses_each_field_once_and_does_not_shuffle(spark):
    accepted_df = ORDERS.judge(
        make_df(spark, "order_feed", [make_order_record(1)]), RUN.now
    ).accepted(RUN)
    plan = get_final_plan(accepted_df)
    assert "Exchange" not in plan
    assert sum("try_cast" in line for line in plan.splitlines()) == 1


def test_failures_per_file(spark):
    line_overrides = [{}, {"unit_cost": "x"}, {"brand": None}, {"source_file": "b.csv"}]
    lines = [LINE | overrides for overrides in line_overrides]
    validation_result = CATALOG.judge(make_df(spark, SUPPLIER_LINES, lines), RUN.now)
    assert collect_tuples(failures_per_group(validation_result, "source_file")) == [
        ("a.csv", 3, 1, 2, "brand,unit_cost"),
        ("b.csv", 1, 1, 0, ""),
    ]


def test_weekly_failures_distinguish_single_field_from_multi_field_failures(spark):
    input_records = [
        make_order_record(1, received_at=march(28, 23)),
        make_order_record(2, received_at=march(29, 0)),
        make_order_record(3),
        make_order_record(4, quantity="0"),
        make_order_record(5, quantity="0", store_key=None),
    ]
    report_df = weekly_failures(
        {"tills": ORDERS.judge(make_df(spark, "order_feed", input_records), RUN.now)}
    )
    assert collect_tuples(report_df) == [
        (date(2026, 3, 29), "tills", "quantity", 2, 1, 4, 0.5),
        (date(2026, 3, 29), "tills", "store_key", 1, 0, 4, 0.25),
    ]
