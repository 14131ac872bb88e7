"""Test data quality gates, assertions, monitors and profiles. All faults are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderlake.definitions import get_sql_definition
from orderlake.quality import assertions, monitors, queries
from orderlake.quality.assertions import DataAssertionError, run_assertions
from orderlake.quality.gates import (
    QualityGate,
    QualityGateError,
    Severity,
    run_gates,
    build_standard_gates,
)
from orderlake.quality.profile import compute_exact_profile, compute_approx_profile
from orderlake.schemas import LONG, STRING, schema
from orderlake.settings import Thresholds
from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    records,
    fetch_sql_records,
    collect_tuples,
)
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
    write_export,
)


def make_gate_report(spark, orders, gates=None):
    return run_gates(
        make_df(spark, "raw_orders", orders), TODAY, gates or build_standard_gates()
    )


def make_valid_models(spark):
    return models(
        spark,
        raw_orders=[make_order(1)],
        raw_customers=[customer(1)],
        raw_exchange_rates=[make_rate("2026-03-31", 1.1)],
        raw_supplier_catalog=[make_catalog_line(1)],
    )


def test_day_without_orders_reports_two_gate_failures_in_one_error(spark):
    report = make_gate_report(spark, [make_order(1, order_date=march(30))])
    assert [(gate.result, gate.status) for gate in report.results] == [
        (0, "FAIL"),
        (0, "PASS"),
    ] * 2
    with pytest.raises(
        QualityGateError, match="orders_not_empty, revenue_sanity_check"
    ) as exc_info:
        report.enforce()
    assert exc_info.value.report is report


def test_null_customer_rate_must_be_strictly_below_threshold(spark):
    orders = [
        make_order(order_id, customer_id=order_id or None) for order_id in range(100)
    ]
    assert make_gate_report(spark, orders).critical_failures == [
        "null_customer_rate_below_threshold"
    ]
    lenient_gates = build_standard_gates(Thresholds(null_customer_rate=0.02))
    assert make_gate_report(spark, orders, lenient_gates).critical_failures == []


def test_nan_revenue_fails_revenue_gate(spark, tmp_path):
    orders = [make_order(1), make_order(2, unit_price_local=float("nan"))]
    assert make_gate_report(spark, orders).critical_failures == ["revenue_sanity_check"]
    export = write_export(tmp_path, raw_orders=orders)
    gates_df = queries.quality_gates(spark, export)
    assert_matches_sql(
        gates_df, connect_duckdb(export), get_sql_definition("quality_gates")
    )


def test_duplicates_only_warn_unless_made_critical(spark):
    orders = [make_order(1)] * 3 + [make_order(2)]
    report = make_gate_report(spark, orders)
    report.enforce()
    assert (report.results[3].result, report.results[3].status) == (1, "FAIL")
    strict_gates = build_standard_gates(
        severities={"duplicate_order_ids": Severity.CRITICAL}
    )
    assert make_gate_report(spark, orders, strict_gates).critical_failures == [
        "duplicate_order_ids"
    ]


def test_gate_exception_counts_as_failure_and_other_gates_still_run(spark):
    broken_gate = QualityGate(
        "broken", lambda orders_df: orders_df.agg(F.sum("no_such_column")), bool
    )
    report = make_gate_report(
        spark, [make_order(1)], [broken_gate, *build_standard_gates()]
    )
    assert [gate.passed for gate in report.results] == [False, True, True, True, True]


def test_clean_data_passes_all_42_assertions(spark):
    report = run_assertions(spark, make_valid_models(spark))
    report.enforce()
    assert (
        len({(result.model, result.column, result.test) for result in report.results})
        == 42
    )


def test_each_of_the_42_assertions_can_fail(spark):
    valid_models = make_valid_models(spark)

    def make_invalid_df(name):
        invalid_values = {
            "bigint": -1,
            "double": -1.0,
            "string": "?",
            "timestamp": march(1),
        }
        row = {
            column: invalid_values.get(dtype)
            for column, dtype in valid_models[name].dtypes
        }
        if name == "fact_orders":
            row |= {
                "customer_id": -2,
                "product_id": -2,
                "date_key": -2,
                "store_key": "??",
            }
        return make_df(spark, valid_models[name].schema.toNullable(), [row, row, {}])

    model_names = {assertion.model for assertion in assertions.STANDARD_ASSERTIONS}
    report = run_assertions(
        spark, valid_models.using({name: make_invalid_df(name) for name in model_names})
    )
    expected = {"not_null": 1, "unique": 1, "no_orphan_orders": 3}
    assert all(
        result.failures == expected.get(result.test, 2) for result in report.results
    )
    with pytest.raises(DataAssertionError, match=r"unique\(dim_store.store_key\)"):
        report.enforce()


def test_assertion_exception_does_not_affect_other_assertions(spark):
    suite = assertions.not_null("stg_orders", "order_id", "no_such_column")
    report = run_assertions(spark, make_valid_models(spark), suite)
    assert [(result.failures, result.passed) for result in report.results] == [
        (0, True),
        (None, False),
    ]


def test_zero_violates_positive_but_not_non_negative(spark):
    orders = [
        make_order(1, quantity=0),
        make_order(2, quantity=-1),
        make_order(3, quantity=None, store_key=" "),
    ]
    built_models = models(spark, raw_orders=orders)
    violations_df = assertions.find_rule_violations(
        built_models, assertions.ORDER_RULES, "order_id"
    )
    assert collect_tuples(
        violations_df, "order_id", "column_name", "test", "bad_value"
    ) == [
        (1, "quantity", "positive", 0.0),
        (2, "quantity", "positive", -1.0),
        (2, "total_amount_usd", "non_negative", -10.0),
        (3, "quantity", "not_null", None),
        (3, "total_amount_usd", "not_null", None),
    ]


def test_null_customer_id_fails_orphan_check_but_not_relationship_check(spark):
    orders = [
        make_order(1),
        make_order(2, customer_id=None),
        make_order(3, customer_id=10**12),
    ]
    built_models = models(spark, raw_orders=orders, raw_customers=[customer(1)])
    orphans_df = assertions.find_orphan_rows(
        built_models, assertions.FACT_RELATIONSHIPS, "order_id"
    )
    assert collect_tuples(orphans_df, "order_id", "test", "key_value") == [
        (2, "no_orphan_orders", None),
        (3, "no_orphan_orders", "1000000000000"),
        (3, "relationships", "1000000000000"),
    ]


def test_volume_alerts_cover_days_without_orders(spark):
    orders = [make_order(day, order_date=march(day)) for day in range(22, 30)]
    orders += [
        make_order(1, order_date=march(1).replace(year=2000)),
        make_order(31, customer_id=None),
    ]
    fact_df = models(spark, raw_orders=orders).fact_orders
    alerts = collect_tuples(
        monitors.daily_volume_alerts(fact_df, TODAY, Thresholds(min_daily_orders=1))
    )
    assert alerts[0] == (date(2026, 3, 22), 1, 20.0, 0.0, None, False, False, False)
    assert alerts[7:] == [
        (date(2026, 3, 29), 1, 20.0, 0.0, 20.0, False, False, False),
        (date(2026, 3, 30), 0, 0.0, 0.0, 20.0, True, False, True),
        (TODAY, 1, 20.0, 1.0, 120 / 7, False, True, False),
    ]


def test_store_is_stale_when_days_since_last_order_exceed_longest_gap(spark):
    days_by_store = {
        "slow": (11, 21),
        "closed": (20, 21, 24),
        "new": (30,),
        "once": (29,),
    }
    store_days = [
        (store, day) for store in days_by_store for day in days_by_store[store]
    ]
    orders = [
        make_order(n, store_key=key, order_date=march(day))
        for n, (key, day) in enumerate(store_days)
    ]
    freshness_df = monitors.check_store_freshness(
        models(spark, raw_orders=orders).stg_orders, TODAY
    )
    assert collect_tuples(
        freshness_df, "store_key", "days_silent", "longest_gap_days", "is_stale"
    ) == [
        ("closed", 7, 3, True),
        ("new", 1, None, False),
        ("once", 2, None, True),
        ("slow", 10, 10, False),
    ]


def test_arrival_lag_uses_first_logged_load(spark):
    orders = [
        make_order(1, order_date=march(28)),
        make_order(
            1, order_date=march(28), updated_at=march(31), pipeline_run_id="load-b"
        ),
        make_order(2),
        make_order(3, pipeline_run_id="unlogged"),
    ]
    runs = [
        make_load_run("load-a", march(30), "FAILED"),
        make_load_run("load-b", march(31)),
    ]
    built_models = models(spark, raw_orders=orders)
    load_runs_df = make_df(spark, "load_runs", runs)
    lags_df = monitors.profile_late_arrivals(
        built_models.stg_orders, built_models.raw_orders, load_runs_df
    )
    assert collect_tuples(lags_df) == [(None, 1, None), (-1, 1, 0.5), (2, 1, 1.0)]


def test_lineage_audit_flags_only_unsuccessful_runs_with_loaded_rows(spark):
    statuses = {"good": "SUCCESS", "hung": "RUNNING", "idle": "FAILED"}
    runs = [
        make_load_run(run_id, march(1), status) for run_id, status in statuses.items()
    ]
    orders = [
        make_order(1, pipeline_run_id=run_id)
        for run_id in ("good", "hung", "stray", "stray")
    ]
    tables = {"orders": make_df(spark, "raw_orders", orders)}
    lineage_df = monitors.audit_run_lineage(make_df(spark, "load_runs", runs), tables)
    assert collect_tuples(lineage_df.drop("duration_seconds")) == [
        ("good", "SUCCESS", 1, False),
        ("hung", "RUNNING", 1, True),
        ("idle", "FAILED", 0, False),
        ("stray", "UNLOGGED", 2, True),
    ]


def test_profiles_distinguish_null_from_empty_string(spark):
    input_schema = schema(text=STRING, unused=LONG)
    df = make_df(
        spark,
        input_schema,
        [{"text": text} for text in (None, None, None, "", "", "a")],
    )
    assert collect_tuples(compute_exact_profile(df)) == [
        ("text", 6, 3, 2),
        ("unused", 6, 6, 0),
    ]
    assert collect_tuples(compute_exact_profile(df.limit(0))) == [
        ("text", 0, 0, 0),
        ("unused", 0, 0, 0),
    ]
    assert collect_tuples(compute_approx_profile(df, input_schema.names)) == [
        ("text", 6, 3, 2, "", 2),
        ("unused", 6, 6, 0, None, 0),
    ]


def test_approx_profile_stays_within_error_bounds_beyond_sketch_capacity(spark):
    skewed_value = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = spark.range(300_000).withColumn("hot", skewed_value)
    hot_profile, id_profile = collect_tuples(compute_approx_profile(df, ["id", "hot"]))
    assert hot_profile[3:] == (
        pytest.approx(200_001, rel=0.05),
        "0",
        pytest.approx(100_000, abs=300),
    )
    assert id_profile[3] == pytest.approx(300_000, rel=0.05)
    assert id_profile[4] is not None and id_profile[5] <= 301


def test_approx_profile_of_raw_orders_is_close_to_exact_counts(spark, exports):
    folder = f"{exports}/sf0.01"
    for row in records(queries.approx_raw_profile(spark, folder)):
        sql = (
            f"SELECT {row['column_name']}::VARCHAR, count(*) FROM raw_orders GROUP BY 1"
        )
        counts = dict(record.values() for record in fetch_sql_records(folder, sql))
        assert row["row_count"] == sum(counts.values())
        assert row["null_count"] == counts.pop(None, 0)
        assert row["distinct_estimate"] == pytest.approx(len(counts), rel=0.05, abs=2)
        expected_top_count = pytest.approx(
            counts[row["top_value"]], abs=row["row_count"] / 1000
        )
        assert (
            row["top_count"] == expected_top_count
            and max(counts.values()) == expected_top_count
        )
