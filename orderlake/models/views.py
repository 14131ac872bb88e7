"""Spark SQL definitions of the staging models, since catalog views can store only SQL text.

They must return the same results as the functions in ``staging``, which the tests verify.
"""

from __future__ import annotations

from collections.abc import Sequence

from orderlake.functions import parsing
from orderlake.functions.text import WHITE_SPACE
from orderlake.models.staging import (
    PRODUCT_TEXT_COLUMNS,
    SUPPLIER_COLUMNS,
    customer_precedence,
)
from orderlake.schemas import RAW_TABLES


def build_staging_view_queries(schema: str, as_of: str) -> dict[str, str]:
    """Return each view's query over a schema's raw tables. ``as_of`` is a SQL date expression."""
    return {
        "stg_orders": _orders_sql(schema, as_of),
        "stg_customers": _customers_sql(schema),
        "stg_exchange_rates": _exchange_rates_sql(schema),
        "stg_supplier_catalog": _supplier_catalog_sql(schema),
        "stg_products": _products_sql(schema),
    }


def _orders_sql(schema: str, as_of: str) -> str:
    operation = "coalesce(cdc_operation, 'I')"
    change_time = "coalesce(updated_at, order_date)"
    operation_priority = f"find_in_set({operation}, 'I,U,D')"
    precedence = [change_time, operation_priority, *RAW_TABLES["raw_orders"].names]
    return f"""
        SELECT order_id, customer_id, product_id, quantity, unit_price_local,
            upper({_trim_sql("currency_code")}) AS currency_code,
            order_date,
            {_trim_sql("store_key")} AS store_key,
            {operation} AS cdc_operation,
            {change_time} AS updated_at,
            pipeline_run_id
        FROM {_latest_per_key_sql(f"{schema}.raw_orders", "order_id", precedence)}
        WHERE {operation} <> 'D' AND floor(unix_seconds(order_date) / 86400) <= unix_date({as_of})
    """


def _customers_sql(schema: str) -> str:
    return f"""
        SELECT customer_id,
            {_trim_sql("name")} AS name,
            lower({_trim_sql("email")}) AS email,
            {_trim_sql("city")} AS city,
            upper({_trim_sql("country")}) AS country,
            {_day("signup_date")} AS signup_date,
            {_trim_sql("customer_segment")} AS customer_segment
        FROM {_latest_per_key_sql(f"{schema}.raw_customers", "customer_id", customer_precedence())}
    """


def _exchange_rates_sql(schema: str) -> str:
    precedence = ["fetched_at", *RAW_TABLES["raw_exchange_rates"].names]
    return f"""
        SELECT upper({_trim_sql("currency_code")}) AS currency_code,
            rate_to_usd,
            upper({_trim_sql("base_currency")}) AS base_currency,
            {_day("rate_date")} AS rate_date,
            {_parse_timestamp_sql("fetched_at")} AS fetched_at,
            pipeline_run_id
        FROM {_latest_per_key_sql(f"{schema}.raw_exchange_rates", "currency_code, rate_date", precedence)}
    """


def _supplier_catalog_sql(schema: str) -> str:
    trimmed = ", ".join(
        f"{_trim_sql(name)} AS {name}" for name in (*PRODUCT_TEXT_COLUMNS, "brand")
    )
    return f"""
        SELECT product_id, {trimmed}, supplier_id, unit_cost, source_file, pipeline_run_id
        FROM {schema}.raw_supplier_catalog
        WHERE product_id IS NOT NULL
    """


def _products_sql(schema: str) -> str:
    text_columns = ", ".join(PRODUCT_TEXT_COLUMNS)
    coalesced = ", ".join(
        f"coalesce(c.{name}, d.{name}) AS {name}" for name in PRODUCT_TEXT_COLUMNS
    )
    return f"""
        WITH described AS (
            SELECT DISTINCT product_id, {text_columns} FROM {schema}.raw_orders WHERE product_id IS NOT NULL
        )
        SELECT product_id, {coalesced}, {", ".join(SUPPLIER_COLUMNS)}
        FROM {schema}.raw_supplier_catalog AS c LEFT JOIN described AS d USING (product_id)
        UNION ALL
        SELECT product_id, {text_columns}, NULL, NULL, NULL
        FROM described LEFT ANTI JOIN {schema}.raw_supplier_catalog USING (product_id)
    """


def _latest_per_key_sql(table: str, keys: str, precedence: Sequence[str]) -> str:
    order_by = ", ".join(f"{expr} DESC NULLS LAST" for expr in precedence)
    row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"(SELECT * FROM (SELECT *, {row_number} AS place FROM {table}) WHERE place = 1)"


def _trim_sql(expr: str) -> str:
    characters = "".join(f"\\u{ord(character):04x}" for character in WHITE_SPACE)
    return f"btrim({expr}, '{characters}')"


def _matches(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A(?:{pattern})\z'"


def _day(expr: str) -> str:
    return f"CASE WHEN {_matches(expr, parsing.DAY)} THEN try_cast({expr} AS date) END"


def _parse_timestamp_sql(expr: str) -> str:
    parsed_as_utc = rf"try_cast(regexp_replace({expr}, r'.{{6}}\z', 'Z') AS timestamp)"
    offset = f"try_cast(right({expr}, 6) AS interval hour to minute)"
    return f"""CASE
        WHEN {_matches(expr, parsing.OFFSET_TIMESTAMP_PATTERN)} THEN try_cast({expr} AS timestamp)
        WHEN {_matches(expr, parsing.LOCAL_TIMESTAMP_PATTERN)} THEN try_cast({expr} || 'Z' AS timestamp)
        WHEN {_matches(expr, parsing.DAY)} THEN try_cast({expr} || 'T00:00:00Z' AS timestamp)
        WHEN {_matches(expr, parsing.LARGE_OFFSET_TIMESTAMP_PATTERN)} THEN {parsed_as_utc} - {offset}
    END"""
