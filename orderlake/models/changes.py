"""Column expressions for the order CDC log: change timestamps and version precedence."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, find_in_set, lit

from orderlake.functions.dates import utc_day
from orderlake.schemas import RAW_TABLES


def change_time() -> Column:
    """Return a version's change timestamp, falling back to the order date if never updated."""
    return coalesce("updated_at", "order_date")


def operation() -> Column:
    """Return the CDC operation (I, U or D). Rows that predate the column default to insert."""
    return coalesce("cdc_operation", lit("I"))


def version_precedence() -> list[Column | str]:
    """Return the sort keys that rank an order's versions; the highest is its current state.

    The latest change ranks highest. For equal timestamps, the priority is delete, update, insert.
    The remaining columns act as tie-breakers, so the result never depends on arrival order.
    """
    operation_rank = find_in_set(operation(), lit("I,U,D"))
    return [
        change_time().alias("change_time"),
        operation_rank.alias("finality"),
        *[name for name in RAW_TABLES["raw_orders"].names if name != "order_id"],
    ]


def is_live(as_of: date) -> Column:
    """Check that the latest version is not a delete and its order date is on or before ``as_of``."""
    return (operation() != "D") & (utc_day("order_date") <= as_of)


def changed_after(watermark: datetime | None) -> Column:
    """Check whether a change is newer than the watermark. All rows match if there is none.

    Each column is compared separately, because a coalesce would prevent Parquet row group skipping.
    """
    if watermark is None:
        return lit(True)
    updated_at = col("updated_at")
    return (updated_at > watermark) | (
        updated_at.isNull() & (col("order_date") > watermark)
    )


def changed_at_or_before(cutoff: datetime) -> Column:
    """Check whether a change occurred at or before ``cutoff``."""
    updated_at = col("updated_at")
    return (updated_at <= cutoff) | (
        updated_at.isNull() & (col("order_date") <= cutoff)
    )
