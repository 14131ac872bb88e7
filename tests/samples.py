"""Builders for small test tables. All people, addresses and products in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.models.star import Models
from orderlake.operators.frames import create_small_dataframe
from orderlake.settings import Run
from orderlake.sources.snapshot import TABLES

TODAY = date(2026, 3, 31)
RUN = Run("run-1", datetime(2026, 3, 31, 23, 59, 59, tzinfo=UTC))
CSV_HEADER = "product_id,product_name,category,subcategory,brand,supplier_id,unit_cost"


def march(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 3, day, hour, tzinfo=UTC)


def make_order(order_id: int, **changes) -> dict:
    """Build a valid order CDC row: by default, two items at 10 EUR, placed on TODAY."""
    return {
        "order_id": order_id,
        "customer_id": 1,
        "product_id": 1,
        "product_name": "Spade",
        "category": "Garden",
        "subcategory": "Digging",
        "quantity": 2,
        "unit_price_local": 10.0,
        "currency_code": "EUR",
        "store_key": "S-1",
        "order_date": march(31),
        "cdc_operation": "I",
        "pipeline_run_id": "load-a",
    } | changes


def customer(customer_id: int, **changes) -> dict:
    return {
        "customer_id": customer_id,
        "name": "Ilo Venn",
        "email": f"c{customer_id}@shop.example",
        "city": "Marn",
        "country": "XA",
        "signup_date": "2025-01-01",
        "customer_segment": "Bronze",
        "pipeline_run_id": "load-a",
    } | changes


def make_rate(rate_date: str, rate_to_usd: float | None, **changes) -> dict:
    return {
        "currency_code": "EUR",
        "rate_to_usd": rate_to_usd,
        "base_currency": "USD",
        "rate_date": rate_date,
        "fetched_at": f"{rate_date}T06:00:00Z",
        "pipeline_run_id": "load-a",
    } | changes


def make_catalog_line(product_id: int | None, **changes) -> dict:
    return {
        "product_id": product_id,
        "product_name": "Steel Spade",
        "category": "Garden",
        "subcategory": "Digging",
        "brand": "Orn",
        "supplier_id": 7,
        "unit_cost": 4.0,
        "source_file": "supplier_catalog_1.csv",
        "pipeline_run_id": "load-a",
    } | changes


def make_order_record(record_id: int, **changes) -> dict:
    """Build a valid order feed record."""
    return {
        "record_id": record_id,
        "received_at": march(31),
        "order_id": str(record_id),
        "customer_id": "1",
        "product_id": "1",
        "quantity": "2",
        "unit_price_local": "10.00",
        "currency_code": "EUR",
        "store_key": "S-1",
        "order_date": "2026-03-31T12:00:00Z",
    } | changes


def make_customer_record(record_id: int, **changes) -> dict:
    """Build a valid customer feed record."""
    feed_fields = {
        "record_id": record_id,
        "received_at": march(31),
        "customer_id": str(record_id),
    }
    return customer(record_id) | feed_fields | changes


def make_payload(payload_id: int, body: str | None) -> dict:
    return {"payload_id": payload_id, "received_at": march(31), "body": body}


def make_load_run(run_id: str, start_time: datetime, status: str = "SUCCESS") -> dict:
    return {"run_id": run_id, "start_time": start_time, "status": status}


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame given a schema or an input table name. Omitted columns are null."""
    schema = TABLES[schema] if isinstance(schema, str) else schema
    return create_small_dataframe(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def models(
    spark: SparkSession, as_of: date = TODAY, **raw_tables: list[dict]
) -> Models:
    """Build the models from the given raw tables. Omitted tables are empty."""
    return Models(lambda name: make_df(spark, name, raw_tables.get(name, [])), as_of)


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows of an input table as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )
    return str(path)


def write_export(export_dir: Path, **tables: list[dict]) -> str:
    """Write an export containing the given tables. Omitted tables are written empty."""
    for name in TABLES:
        write_table(export_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(export_dir)


def list_data_files(directory: str) -> set[Path]:
    """Recursively list a directory's data files. Spark generates new file names on each write."""
    files = Path(directory).rglob("part-*")
    return {
        path.relative_to(directory) for path in files if "_pending" not in path.parts
    }


def crash(*_arguments) -> None:
    """Raise OSError to simulate a process crash during a patched step."""
    raise OSError("made-up crash")
