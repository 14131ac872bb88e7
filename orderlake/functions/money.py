"""Monetary expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col


def local_amount() -> Column:
    """Return the order total in local currency."""
    return col("quantity") * col("unit_price_local")


def order_revenue() -> Column:
    """Return a fact row's revenue: the USD amount, falling back to the local amount."""
    return coalesce("total_amount_usd", local_amount())


def to_cents(amount: Column | str) -> Column:
    """Round a total to two decimal places, half away from zero. Apply after aggregating."""
    return F.round(amount, 2)
