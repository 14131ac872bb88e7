"""Data assertions on the staging models and marts. Violations can be listed or just counted."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from orderlake.models.star import Models
from orderlake.operators.frames import union_all
from orderlake.operators.lookup import join_lookup
from orderlake.session import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Assertion(ABC):
    """A named data test on a single column of a model."""

    model: str
    column: str
    test: str

    def labels(self) -> list[Column]:
        """Return the literal columns that identify this assertion in a violation report."""
        label_values = {
            "model": self.model,
            "column_name": self.column,
            "test": self.test,
        }
        return [lit(value).alias(name) for name, value in label_values.items()]

    def basis(self, models: Models, batch: Sequence[Assertion] = ()) -> DataFrame:
        """Return a batch's aggregation input. Each row represents ``occurrences`` model rows."""
        return models.value_counts(self.model, self.column)

    @abstractmethod
    def failures(self) -> Column:
        """Return an aggregate expression that counts failures over ``basis``."""


@dataclass(frozen=True)
class RowAssertion(Assertion):
    """Fails for each row where the ``broken`` predicate is true. A null result passes."""

    broken: Callable[[Column], Column]

    def basis(self, models: Models, batch: Sequence[Assertion] = ()) -> DataFrame:
        return models[self.model].withColumn("occurrences", lit(1))

    def failures(self) -> Column:
        return _count_rows_where(self.broken(col(self.column)))


@dataclass(frozen=True)
class UniqueAssertion(Assertion):
    """Fails once for each duplicated non-null value."""

    test: str = "unique"

    def is_repeated(self) -> Column:
        return isnotnull(self.column) & (col("occurrences") > 1)

    def failures(self) -> Column:
        return count_if(self.is_repeated())


@dataclass(frozen=True)
class RelationshipAssertion(Assertion):
    """Fails for each row whose foreign key is missing from the same-named column of ``parent``."""

    parent: str
    null_fails: bool = False

    @property
    def marker(self) -> str:
        return f"{self.column}_in_{self.parent}"

    def marked(self, df: DataFrame, models: Models) -> DataFrame:
        """Add the ``marker`` column, which is null where the key has no match in the parent."""
        if self.marker in df.columns:
            return df
        parent_keys = models[self.parent].select(self.column).distinct()
        return join_lookup(
            df, parent_keys.withColumn(self.marker, lit(True)), self.column
        )

    def is_broken(self) -> Column:
        return isnull(self.marker) & (isnotnull(self.column) | lit(self.null_fails))

    def basis(self, models: Models, batch: Sequence[Assertion] = ()) -> DataFrame:
        """Return value counts for every column in the batch, computed in one scan of the model."""
        checks = [self, *batch]
        columns = list(dict.fromkeys(check.column for check in checks))
        grouping_column = coalesce(
            *[when(grouping(name) == 0, name) for name in columns]
        )
        df = models[self.model].groupingSets([[name] for name in columns], *columns)
        df = df.agg(
            count("*").alias("occurrences"), grouping_column.alias("counted_column")
        )
        return reduce(lambda acc, check: check.marked(acc, models), checks, df)

    def failures(self) -> Column:
        return _count_rows_where(
            (col("counted_column") == self.column) & self.is_broken()
        )


def not_null(model: str, *columns: str) -> list[RowAssertion]:
    return [RowAssertion(model, column, "not_null", isnull) for column in columns]


def positive(model: str, *columns: str) -> list[RowAssertion]:
    return [
        RowAssertion(model, column, "positive", lambda value: value <= 0)
        for column in columns
    ]


def non_negative(model: str, column: str, test: str = "non_negative") -> RowAssertion:
    return RowAssertion(model, column, test, lambda value: value < 0)


PRIMARY_KEYS = {
    "stg_orders": "order_id",
    "stg_customers": "customer_id",
    "stg_products": "product_id",
    "fact_orders": "order_id",
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_date": "date_key",
    "dim_currency": "currency_code",
    "dim_store": "store_key",
}
_FACT_DIMENSIONS = ("dim_customers", "dim_products", "dim_date", "dim_store")

ORDER_RULES = (
    *not_null("stg_orders", "order_id", "customer_id", "product_id", "quantity"),
    *not_null(
        "stg_orders", "unit_price_local", "currency_code", "order_date", "store_key"
    ),
    *positive("stg_orders", "quantity", "unit_price_local"),
    *not_null(
        "fact_orders",
        "order_id",
        *(PRIMARY_KEYS[parent] for parent in _FACT_DIMENSIONS),
    ),
    *not_null("fact_orders", "total_amount_usd"),
    non_negative("fact_orders", "total_amount_usd"),
)
FACT_RELATIONSHIPS = (
    *(
        RelationshipAssertion("fact_orders", PRIMARY_KEYS[dim], "relationships", dim)
        for dim in _FACT_DIMENSIONS
    ),
    RelationshipAssertion(
        "fact_orders", "customer_id", "no_orphan_orders", "dim_customers", True
    ),
)
STANDARD_ASSERTIONS = (
    *ORDER_RULES,
    *FACT_RELATIONSHIPS,
    non_negative("fact_orders", "total_amount_usd", test="positive_revenue"),
    *not_null("stg_exchange_rates", "currency_code", "rate_to_usd"),
    *positive("stg_exchange_rates", "rate_to_usd"),
    *(
        rule
        for model, key in PRIMARY_KEYS.items()
        if key != "order_id"
        for rule in not_null(model, key)
    ),
    *(UniqueAssertion(model, key) for model, key in PRIMARY_KEYS.items()),
)


@dataclass(frozen=True)
class AssertionResult:
    """The result of an assertion. ``failures`` is None if it could not be evaluated."""

    model: str
    column: str
    test: str
    failures: int | None

    @property
    def passed(self) -> bool:
        return self.failures == 0


@dataclass(frozen=True)
class AssertionReport:
    """The results of an assertion suite."""

    results: tuple[AssertionResult, ...]

    @property
    def failed(self) -> list[AssertionResult]:
        return [result for result in self.results if not result.passed]

    def enforce(self) -> None:
        """Raise ``DataAssertionError`` if any assertion failed."""
        if self.failed:
            raise DataAssertionError(self)


class DataAssertionError(Exception):
    """Raised when assertions fail. Lists every failed assertion and exposes the full ``report``."""

    def __init__(self, report: AssertionReport) -> None:
        names = ", ".join(
            f"{result.test}({result.model}.{result.column})" for result in report.failed
        )
        super().__init__(f"data assertions failed: {names}")
        self.report = report


def run_assertions(
    spark: SparkSession,
    models: Models,
    assertions: Sequence[Assertion] = STANDARD_ASSERTIONS,
) -> AssertionReport:
    """Count the failures of every assertion. A failure or exception does not stop the others."""

    def run_batch(batch: Sequence[Assertion]) -> list[AssertionResult]:
        try:
            counts = (
                batch[0]
                .basis(models, batch)
                .agg(*[check.failures() for check in batch])
                .first()
            )
        except Exception:
            if len(batch) > 1:
                return [result for check in batch for result in run_batch([check])]
            logger.exception("%s could not be evaluated", batch[0])
            counts = [None]
        return [
            AssertionResult(a.model, a.column, a.test, n) for a, n in zip(batch, counts)
        ]

    batch_results = run_concurrently(spark, run_batch, _batches(assertions))
    return AssertionReport(tuple(result for batch in batch_results for result in batch))


def _batches(assertions: Sequence[Assertion]) -> list[list[Assertion]]:
    """Batch assertions so each batch needs only one scan of its first assertion's ``basis``."""
    batches = defaultdict(list)
    for check in sorted(
        assertions, key=lambda assertion: isinstance(assertion, RowAssertion)
    ):
        if isinstance(check, RelationshipAssertion):
            batches[check.model, RelationshipAssertion].append(check)
        elif (
            isinstance(check, RowAssertion)
            and (check.model, check.column) not in batches
        ):
            batches[check.model].append(check)
        else:
            batches[check.model, check.column].append(check)
    return list(batches.values())


def find_rule_violations(
    models: Models, rules: Sequence[RowAssertion], row_id: str
) -> DataFrame:
    """Return one row per rule violation, with the value if numeric. Each model is read once."""

    def find_model_violations(model: str) -> DataFrame:
        df = models[model]
        violations = []
        for rule in (rule for rule in rules if rule.model == model):
            value = col(rule.column)
            is_numeric = isinstance(df.schema[rule.column].dataType, NumericType)
            bad_value = (
                (value if is_numeric else lit(None)).cast("double").alias("bad_value")
            )
            violations.append(
                (rule.broken(value), struct(*rule.labels(), row_id, bad_value))
            )
        return _explode_violations(df, violations)

    return union_all(
        find_model_violations(model)
        for model in dict.fromkeys(rule.model for rule in rules)
    )


def find_duplicate_keys(models: Models, checks: Sequence[UniqueAssertion]) -> DataFrame:
    """Return one row per model and duplicate key, with its row count."""
    return union_all(
        check.basis(models)
        .filter(check.is_repeated())
        .select(lit(check.model), check.column, "occurrences")
        .toDF("model", "key_value", "occurrences")
        for check in checks
    )


def find_orphan_rows(
    models: Models, checks: Sequence[RelationshipAssertion], row_id: str
) -> DataFrame:
    """Return one row per foreign key violation, with the unmatched key. Each model is read once."""

    def find_model_orphans(model: str) -> DataFrame:
        df = models[model]
        violations = []
        for check in (check for check in checks if check.model == model):
            df = check.marked(df, models)
            key_value = col(check.column).cast("string").alias("key_value")
            details = struct(*check.labels(), row_id, key_value)
            violations.append((check.is_broken(), details))
        return _explode_violations(df, violations)

    return union_all(
        find_model_orphans(model)
        for model in dict.fromkeys(check.model for check in checks)
    )


def _explode_violations(
    df: DataFrame, violations: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """For each (condition, struct) pair, emit the struct as a row where the condition is true."""
    has_violation = reduce(or_, (condition for condition, _ in violations))
    details_array = array(
        *[when(condition, details) for condition, details in violations]
    )
    return df.filter(has_violation).select(inline(array_compact(details_array)))


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("occurrences"))))
