"""Job configuration: run metadata, data quality thresholds and the date dimension range."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Run:
    """Metadata for a single job execution.

    Jobs use ``now`` instead of the system clock, so retries and backfills evaluate records exactly
    as the first attempt did. A retry reuses the original run ID.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    schedule: str = "warehouse_daily"

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("the time of a run needs a time zone")

    @property
    def day(self) -> date:
        """The run's UTC date, used as the load date and the as-of date for its models."""
        return self.now.astimezone(UTC).date()


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for data quality checks and monitoring."""

    null_customer_rate: float = 0.01
    min_daily_orders: int = 100
    revenue_deviation: float = 0.5
    hourly_rejects: int = 50


@dataclass(frozen=True)
class Calendar:
    """The range of the date dimension. Orders outside it are kept with a null date key."""

    first_day: date = date(2023, 1, 1)
    last_day: date = date(2027, 12, 31)


DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_CALENDAR = Calendar()
