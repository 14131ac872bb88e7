"""Data quality reports that summarize validation results for source owners."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    split,
    when,
)

from orderlake.functions.dates import utc_day, week_start
from orderlake.operators.frames import union_all
from orderlake.validation.contract import ValidationResult, is_valid


def get_record_results(result: ValidationResult) -> DataFrame:
    """Return the validation status and failed fields for each ``record_id``."""
    return result.rows.select(
        "record_id", is_valid().alias("is_valid"), "failed_fields"
    )


def failures_per_group(result: ValidationResult, group_col: str) -> DataFrame:
    """Return record counts, reject counts and failed fields by ``group_col``, e.g. the source file.

    The report tells a data producer which fields to fix and how many records are affected.
    """
    failed_names = [
        when(bool_or(field.fails()), field.name)
        for field in result.contract.checked_fields
    ]
    return result.rows.groupBy(group_col).agg(
        count("*").alias("records"),
        count_if(is_valid()).alias("valid"),
        count_if(~is_valid()).alias("rejected"),
        concat_ws(",", *failed_names).alias("fields_at_fault"),
    )


def weekly_failures(results_by_source: Mapping[str, ValidationResult]) -> DataFrame:
    """Count validation failures by source, field and week of ``received_at``.

    ``only_failure`` counts the records that would become valid if that field alone were fixed.
    Records are pre-aggregated by combination of failed fields, so later steps process only a few
    rows per week.
    """
    outcomes = union_all(
        result.rows.select(
            week_start(utc_day("raw_record.received_at")).alias("week_start"),
            lit(source).alias("source"),
            "failed_fields",
        )
        for source, result in results_by_source.items()
    )
    group_cols = ["week_start", "source"]
    is_only_failure = col("failed_fields") == col("field_name")
    return (
        outcomes.groupBy(*group_cols, "failed_fields")
        .agg(count("*").alias("records"))
        .withColumn(
            "week_records", F.sum("records").over(Window.partitionBy(*group_cols))
        )
        .filter(~is_valid())
        .withColumn("field_name", explode(split("failed_fields", ",")))
        .groupBy(*group_cols, "field_name")
        .agg(
            F.sum("records").alias("failed_records"),
            F.sum(when(is_only_failure, col("records")).otherwise(0)).alias(
                "only_failure"
            ),
            F.max("week_records").alias("week_records"),
        )
        .withColumn("failure_rate", col("failed_records") / col("week_records"))
    )
