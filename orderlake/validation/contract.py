"""Data contracts: typed fields with validation rules, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from orderlake.functions.parsing import (
    finite_or_null,
    parse_decimal,
    parse_instant,
    parse_integer,
)
from orderlake.schemas import DOUBLE, TIMESTAMP, LONG, STRING, schema
from orderlake.settings import Run

ERRORS_TYPE = ArrayType(schema(field=STRING, reason=STRING))

_PARSERS = {LONG: parse_integer, DOUBLE: parse_decimal, TIMESTAMP: parse_instant}


@dataclass(frozen=True)
class Field:
    """The data type and validation rule for one field of a record.

    A checked field fails if it is missing, cannot be parsed as ``kind`` or violates ``rule``;
    ``expected`` describes a valid value in the error message. An unchecked field is passed through,
    or set to null if it cannot be parsed. ``default`` applies only when the column is absent from
    the input schema.
    """

    name: str
    kind: DataType = STRING
    expected: str = "text"
    rule: Callable[[Column], Column] | None = None
    checked: bool = True
    default: str | None = None

    def sent(self, raw_schema: StructType) -> Column:
        """Return the raw value, or the default if the field is not in ``raw_schema``."""
        return (
            _raw_field(self.name)
            if self.name in raw_schema.names
            else lit(self.default).cast(STRING)
        )

    def typed(self, raw_schema: StructType) -> Column:
        """Return the value parsed as ``kind``, or null if it cannot be parsed."""
        if self.name in raw_schema.names:
            return _parse_field(self.name, raw_schema[self.name].dataType, self.kind)
        return lit(self.default).cast(self.kind).alias(self.name)

    def fails(self) -> Column:
        """Return whether the parsed value in this field's column violates the contract."""
        value = col(self.name)
        if self.rule is None:
            return value.isNull()
        return value.isNull() | ~self.rule(value).eqNullSafe(True)

    def error(self, raw_schema: StructType) -> Column:
        """Return a struct of the field name and failure reason, or null if the field is valid."""
        is_missing = self.sent(raw_schema).isNull()
        reason = when(is_missing, "is missing").otherwise(f"must be {self.expected}")
        error = struct(lit(self.name).alias("field"), reason.alias("reason"))
        return when(self.fails(), error)


@dataclass(frozen=True)
class Contract:
    """The schema and validation rules for a source's records. Unlisted fields are dropped."""

    name: str
    fields: tuple[Field, ...]

    @property
    def checked_fields(self) -> list[Field]:
        """The fields subject to validation, sorted by name."""
        return sorted(
            (field for field in self.fields if field.checked), key=lambda f: f.name
        )

    def judge(self, records: DataFrame) -> ValidationResult:
        """Parse and validate every record without a shuffle. Malformed records never raise."""
        raw_schema = records.schema
        values = struct(*[field.typed(raw_schema) for field in self.fields])
        # With a plain projection, Spark would inline the parsing into every filter on the validation
        # result. A generator acts as an optimization barrier, so each string is parsed only once.
        parsed = records.select(struct("*").alias("raw_record")).select(
            "raw_record", inline(array(values))
        )
        failed_names = [
            when(field.fails(), field.name) for field in self.checked_fields
        ]
        return ValidationResult(
            self, parsed.withColumn("failed_fields", concat_ws(",", *failed_names))
        )


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating records against a contract.

    ``rows`` holds each ``raw_record``, its parsed fields and ``failed_fields``, a comma-separated
    list of the invalid field names in alphabetical order.
    """

    contract: Contract
    rows: DataFrame

    def accepted(self, run: Run, *extra_cols: Column) -> DataFrame:
        """Return the valid records with their parsed fields and the pipeline run ID."""
        field_names = [field.name for field in self.contract.fields]
        run_id_col = lit(run.run_id).alias("pipeline_run_id")
        return self.rows.filter(is_valid()).select(
            *field_names, run_id_col, *extra_cols
        )

    def rejected(self, run: Run, *extra_cols: Column) -> DataFrame:
        """Return invalid records as quarantine entries with the full raw record and all errors."""
        raw_schema = self.rows.schema["raw_record"].dataType
        errors = array(
            *[field.error(raw_schema) for field in self.contract.checked_fields]
        )
        return self.rows.filter(~is_valid()).select(
            "raw_record",
            array_compact(errors).alias("errors"),
            lit(self.contract.name).alias("contract"),
            lit(run.run_id).alias("pipeline_run_id"),
            lit(run.now).alias("quarantined_at"),
            *extra_cols,
        )


def is_valid() -> Column:
    """Return whether a record passed contract validation."""
    return col("failed_fields") == ""


def extract_failed_fields() -> Column:
    """Derive ``failed_fields`` from the errors of a quarantine entry."""
    return array_join("errors.field", ",").alias("failed_fields")


def quarantine_schema(raw_schema: StructType) -> StructType:
    """Return the quarantine entry schema for records with the given raw schema."""
    return schema(
        raw_record=raw_schema,
        errors=ERRORS_TYPE,
        contract=STRING,
        pipeline_run_id=STRING,
        quarantined_at=TIMESTAMP,
    )


def _raw_field(name: str) -> Column:
    return col("raw_record")[name]


@cache
def _parse_field(name: str, sent_as: DataType, kind: DataType) -> Column:
    """Parse a raw field as ``kind``. Cached to avoid rebuilding large expressions in every batch."""
    raw_value = _raw_field(name)
    if kind == DOUBLE and isinstance(sent_as, NumericType):
        value = finite_or_null(raw_value.cast(DOUBLE))
    elif kind == LONG and isinstance(sent_as, NumericType):
        value = when(raw_value.try_cast(LONG) == raw_value, raw_value.try_cast(LONG))
    elif kind in (sent_as, STRING):
        value = raw_value.cast(kind)
    else:
        value = _PARSERS[kind](raw_value.cast(STRING))
    return value.alias(name)
