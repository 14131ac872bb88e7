"""The warehouse models and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from orderlake.functions.dates import utc_day
from orderlake.models import dimensions, facts, staging
from orderlake.scratch import written_once
from orderlake.settings import DEFAULT_CALENDAR, Calendar

STAGING_MODELS = (
    "stg_orders",
    "stg_customers",
    "stg_exchange_rates",
    "stg_supplier_catalog",
    "stg_products",
)


class Models:
    """Raw tables, staging models and marts as of a date, accessible by attribute or by name.

    ``read_raw`` returns a raw table given its name. Models are lazy: accessing one builds its
    query plan and reads only the raw tables it depends on.
    """

    def __init__(
        self,
        read_raw: Callable[[str], DataFrame],
        as_of: date,
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        self._read_raw = read_raw
        self._stored: dict[str, DataFrame] = {}
        self.as_of = as_of
        self.calendar = calendar

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def using(self, overrides: Mapping[str, DataFrame]) -> Models:
        """Return a copy with the given models overridden and downstream models built on them."""
        models = Models(self.__getitem__, self.as_of, self.calendar)
        models._stored = self._stored | dict(overrides)
        vars(models).update(models._stored)
        return models

    @contextmanager
    def materialized(self, *names: str) -> Iterator[Models]:
        """Materialize the named models for reuse by multiple jobs within the context.

        They are written to shared scratch storage, so they survive executor loss and readers
        benefit from column pruning.
        """
        frames = [self[name] for name in names]
        with written_once(frames[0].sparkSession, *frames) as materialized_frames:
            yield self.using(dict(zip(names, materialized_frames)))

    def since(self, start_date: date) -> Models:
        """Return a copy that stages only the orders dated on or after ``start_date``.

        If any version of an order is in the date range, all its versions are ranked. Filtering the
        versions first would restore an order that a later version moved out of the range.
        """
        if "stg_orders" in self._stored:
            staged = self.stg_orders
        else:
            order_ids = staging.get_order_ids_in_date_range(
                self.raw_orders, start_date, self.as_of
            )
            versions = staging.get_order_versions(self.raw_orders, order_ids)
            staged = staging.stage_orders(versions, self.as_of)
        return self.using(
            {"stg_orders": staged.filter(utc_day("order_date") >= start_date)}
        )

    def value_counts(self, name: str, column: str) -> DataFrame:
        """Count the ``occurrences`` of each distinct value in a model's column."""
        if (name, column) == (
            "stg_products",
            "product_id",
        ) and name not in self._stored:
            return staging.count_staged_products(
                self.raw_orders, self.raw_supplier_catalog
            )
        return self[name].groupBy(column).agg(count("*").alias("occurrences"))

    def row_count(self, name: str) -> DataFrame:
        """Return a model's ``row_count`` as a lazy single-row DataFrame."""
        if name == "stg_products":
            counts = self.value_counts(name, "product_id")
            return counts.agg(zeroifnull(F.sum("occurrences")).alias("row_count"))
        return self[name].agg(count("*").alias("row_count"))

    def publish(self, *names: str) -> None:
        """Register the named models as temporary SQL views."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self._read_raw("raw_orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self._read_raw("raw_customers")

    @cached_property
    def raw_exchange_rates(self) -> DataFrame:
        return self._read_raw("raw_exchange_rates")

    @cached_property
    def raw_supplier_catalog(self) -> DataFrame:
        return self._read_raw("raw_supplier_catalog")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw_orders, self.as_of)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stage_exchange_rates(self.raw_exchange_rates)

    @cached_property
    def stg_supplier_catalog(self) -> DataFrame:
        return staging.stage_supplier_catalog(self.raw_supplier_catalog)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw_orders, self.raw_supplier_catalog)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return facts.build_order_facts(
            self.stg_orders, self.stg_exchange_rates, self.calendar
        )

    @cached_property
    def spending(self) -> DataFrame:
        return facts.aggregate_customer_spending(self.fact_orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.build_customer_dimension(
            self.stg_customers, self.fact_orders, self.as_of
        )

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.build_product_dimension(
            self.raw_orders, self.raw_supplier_catalog
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.build_date_dimension(
            self.raw_orders.sparkSession, self.calendar
        )

    @cached_property
    def dim_currency(self) -> DataFrame:
        return dimensions.build_currency_dimension(self.stg_exchange_rates)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.build_store_dimension(self.stg_orders)
