"""Explicit schemas for all stored tables. The library never infers schemas from files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DAY = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_FIELDS = dict(
    order_id=LONG,
    customer_id=LONG,
    product_id=LONG,
    product_name=STRING,
    category=STRING,
    subcategory=STRING,
    quantity=LONG,
    unit_price_local=DOUBLE,
    currency_code=STRING,
    store_key=STRING,
    order_date=TIMESTAMP,
    updated_at=TIMESTAMP,
    cdc_operation=STRING,
)
_CUSTOMER_FIELDS = dict(
    customer_id=LONG,
    name=STRING,
    email=STRING,
    city=STRING,
    country=STRING,
    signup_date=STRING,
    customer_segment=STRING,
)
_RATE_FIELDS = dict(
    currency_code=STRING,
    rate_to_usd=DOUBLE,
    base_currency=STRING,
    rate_date=STRING,
    fetched_at=STRING,
)
_PRODUCT_FIELDS = dict(
    product_id=LONG,
    product_name=STRING,
    category=STRING,
    subcategory=STRING,
    brand=STRING,
    supplier_id=LONG,
    unit_cost=DOUBLE,
)

# Inboxes: records as received, with all business fields stored as strings.
ORDER_FEED = schema(
    record_id=LONG,
    received_at=TIMESTAMP,
    **dict.fromkeys(_ORDER_FIELDS, STRING),
    till_note=STRING,
)
CUSTOMER_FEED = schema(
    record_id=LONG, received_at=TIMESTAMP, **dict.fromkeys(_CUSTOMER_FIELDS, STRING)
)
RATE_PAYLOADS = schema(payload_id=LONG, received_at=TIMESTAMP, body=STRING)
RATE_QUOTES = schema(payload_id=LONG, **_RATE_FIELDS, received_at=TIMESTAMP)
SUPPLIER_FILES = schema(file_name=STRING, received_at=TIMESTAMP, content=STRING)
SUPPLIER_COLUMNS = tuple(_PRODUCT_FIELDS)
SUPPLIER_LINES = schema(source_file=STRING, **dict.fromkeys(_PRODUCT_FIELDS, STRING))

# Bronze: validated and typed records, with their source identifiers.
BRONZE_ORDERS = schema(record_id=LONG, **_ORDER_FIELDS, pipeline_run_id=STRING)
BRONZE_CUSTOMERS = schema(record_id=LONG, **_CUSTOMER_FIELDS, pipeline_run_id=STRING)
BRONZE_RATES = schema(payload_id=LONG, **_RATE_FIELDS, pipeline_run_id=STRING)
BRONZE_CATALOG = schema(**_PRODUCT_FIELDS, source_file=STRING, pipeline_run_id=STRING)

RAW_TABLES = {
    "raw_orders": schema(**_ORDER_FIELDS, pipeline_run_id=STRING),
    "raw_customers": schema(**_CUSTOMER_FIELDS, pipeline_run_id=STRING),
    "raw_exchange_rates": schema(**_RATE_FIELDS, pipeline_run_id=STRING),
    "raw_supplier_catalog": BRONZE_CATALOG,
}

FACT_ORDERS = schema(
    order_id=LONG,
    customer_id=LONG,
    store_key=STRING,
    product_id=LONG,
    date_key=LONG,
    currency_code=STRING,
    quantity=LONG,
    unit_price_local=DOUBLE,
    rate_to_usd=DOUBLE,
    unit_price_usd=DOUBLE,
    total_amount_usd=DOUBLE,
    rate_is_stale=BOOLEAN,
    order_date=DAY,
    pipeline_run_id=STRING,
)

DIMENSIONS = {
    "dim_customers": schema(
        **(_CUSTOMER_FIELDS | {"signup_date": DAY}),
        total_orders=LONG,
        lifetime_value_usd=DOUBLE,
        first_order_date=DAY,
        last_order_date=DAY,
        days_since_last_order=LONG,
    ),
    "dim_products": schema(**_PRODUCT_FIELDS),
    "dim_date": schema(
        date_key=LONG,
        full_date=DAY,
        year=LONG,
        quarter=LONG,
        month=LONG,
        month_name=STRING,
        week_of_year=LONG,
        day_of_month=LONG,
        day_of_week=LONG,
        day_name=STRING,
        is_weekend=BOOLEAN,
    ),
    "dim_currency": schema(
        currency_code=STRING, latest_rate_to_usd=DOUBLE, rate_as_of=DAY
    ),
    "dim_store": schema(
        store_key=STRING, store_name=STRING, city=STRING, region=STRING, country=STRING
    ),
}

# Pipeline state and lookup tables.
FILE_MANIFEST = schema(file_name=STRING)
FILE_HEADERS = schema(
    file_name=STRING, pipeline_run_id=STRING, missing_columns=STRING, data_rows=LONG
)
WATERMARKS = schema(table_name=STRING, last_loaded_at=TIMESTAMP)
LOAD_RUNS = schema(
    run_id=STRING,
    dag_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    status=STRING,
)
REFRESH_DAYS = schema(as_of=DAY, written_at=TIMESTAMP)
WITHDRAWN_RUNS = schema(pipeline_run_id=STRING)
COUNTRY_REGIONS = schema(country_code=STRING, country_name=STRING, region=STRING)
