"""The warehouse's four source feeds and their data contracts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from orderlake import schemas
from orderlake.functions.parsing import is_full_match
from orderlake.schemas import DOUBLE, TIMESTAMP, LONG, STRING
from orderlake.sources.warehouse import Warehouse
from orderlake.validation.contract import (
    Contract,
    Field,
    ValidationResult,
    quarantine_schema,
)


def _positive_integer(name: str) -> Field:
    return Field(name, LONG, "a whole number above 0", lambda value: value > 0)


def _positive_number(name: str) -> Field:
    return Field(name, DOUBLE, "a number above 0", lambda value: value > 0)


def _code(name: str, letters: int) -> Field:
    pattern = "[A-Z]" * letters
    return Field(
        name,
        STRING,
        f"{letters} capital letters",
        lambda value: is_full_match(value, pattern),
    )


def _non_empty(name: str) -> Field:
    return Field(name, STRING, "at least one character", lambda value: value != "")


def _unchecked(name: str, data_type: DataType = STRING) -> Field:
    return Field(name, data_type, checked=False)


def order_contract(now: datetime | Column) -> Contract:
    """Build the contract for order changes, which rejects order dates later than ``now``.

    The change time, CDC operation and product attributes are passed through without validation,
    since staging needs them to find an order's latest version and to describe products missing
    from the catalog.
    """
    return Contract(
        "OrderContract",
        (
            _unchecked("record_id", LONG),
            _positive_integer("order_id"),
            _positive_integer("customer_id"),
            _positive_integer("product_id"),
            _unchecked("product_name"),
            _unchecked("category"),
            _unchecked("subcategory"),
            _positive_integer("quantity"),
            _positive_number("unit_price_local"),
            _code("currency_code", letters=3),
            Field("store_key"),
            Field(
                "order_date",
                TIMESTAMP,
                "a time that is not in the future",
                lambda ts: ts <= now,
            ),
            _unchecked("updated_at", TIMESTAMP),
            _unchecked("cdc_operation"),
        ),
    )


CUSTOMER_CONTRACT = Contract(
    "CustomerContract",
    (
        _unchecked("record_id", LONG),
        _positive_integer("customer_id"),
        _non_empty("name"),
        Field("email"),
        Field("city"),
        _code("country", letters=2),
        Field("signup_date"),
        Field("customer_segment"),
    ),
)

RATE_CONTRACT = Contract(
    "ExchangeRateContract",
    (
        _unchecked("payload_id", LONG),
        _code("currency_code", letters=3),
        _positive_number("rate_to_usd"),
        Field("base_currency", default="USD"),
        Field("rate_date"),
        _unchecked("fetched_at"),
    ),
)

CATALOG_CONTRACT = Contract(
    "SupplierCatalogContract",
    (
        _positive_integer("product_id"),
        _non_empty("product_name"),
        _non_empty("category"),
        _non_empty("subcategory"),
        _non_empty("brand"),
        _positive_integer("supplier_id"),
        Field("unit_cost", DOUBLE, "a number of 0 or more", lambda value: value >= 0),
        _unchecked("source_file"),
    ),
)


@dataclass(frozen=True)
class Feed:
    """A source feed: its directory name in each zone, its contract and its schema at each stage."""

    name: str
    contract_at: Callable[[datetime | Column], Contract]
    sent_schema: StructType
    bronze_schema: StructType
    raw_table: str

    def judge(self, records: DataFrame, now: datetime | Column) -> ValidationResult:
        """Validate records against this feed's contract."""
        return self.contract_at(now).judge(records)

    def landed(self, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
        """Read this feed's rows from the bronze zone, optionally for a single run."""
        return warehouse.bronze.read(self.name, self.bronze_schema, run_id)

    def quarantined(self, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
        """Read this feed's entries from the quarantine zone, optionally for a single run."""
        return warehouse.quarantine.read(
            self.name, quarantine_schema(self.sent_schema), run_id
        )


RATES = Feed(
    "exchange_rates",
    lambda now: RATE_CONTRACT,
    schemas.RATE_QUOTES,
    schemas.BRONZE_RATES,
    "raw_exchange_rates",
)
ORDERS = Feed(
    "orders_cdc",
    order_contract,
    schemas.ORDER_FEED,
    schemas.BRONZE_ORDERS,
    "raw_orders",
)
CUSTOMERS = Feed(
    "customers",
    lambda now: CUSTOMER_CONTRACT,
    schemas.CUSTOMER_FEED,
    schemas.BRONZE_CUSTOMERS,
    "raw_customers",
)
CATALOG = Feed(
    "supplier_catalog",
    lambda now: CATALOG_CONTRACT,
    schemas.SUPPLIER_LINES,
    schemas.BRONZE_CATALOG,
    "raw_supplier_catalog",
)
FEEDS = (RATES, ORDERS, CUSTOMERS, CATALOG)
