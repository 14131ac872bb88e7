"""Parse CSV content whose column order and count vary between files.

Spark's CSV reader applies one header to all files and would silently swap reordered columns.
This module maps columns using each file's own header, in a single pass for any number of layouts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from orderlake.schemas import SUPPLIER_COLUMNS

# A quote opens a quoted section only at the start of a field. The quantifiers are possessive, so
# matching takes linear time and constant stack space on fields of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
CSV_FIELDS_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_LINE_PATTERN = rf"\G({CSV_FIELDS_PATTERN})(?:\r?\n|\z)"


def parse_lines(
    csv_files: DataFrame, columns: Sequence[str] = SUPPLIER_COLUMNS
) -> DataFrame:
    """Parse ``content`` into one row per data line, with ``source_file`` and ``columns`` as strings.

    A value is null if the field is empty, the line has too few fields or the header lacks the exact
    column name. For duplicate header names, the last occurrence is used. Empty lines are skipped.
    """
    header = col("header")
    reverse_positions = [array_position(reverse(header), name) for name in columns]
    column_indices = array(
        *[when(pos > 0, size(header) - pos).cast("int") for pos in reverse_positions]
    )
    lines = (
        csv_files.select("file_name", "content", _parse_header().alias("header"))
        .select("file_name", "content", column_indices.alias("places"))
        .select("file_name", "places", explode(_extract_data_lines()).alias("line"))
        .select("file_name", "places", _split_fields(col("line")).alias("fields"))
    )
    return lines.select(
        col("file_name").alias("source_file"),
        *[
            nullif(get("fields", col("places")[index]), lit("")).alias(name)
            for index, name in enumerate(columns)
        ],
    )


def audit_headers(
    csv_files: DataFrame, columns: Sequence[str] = SUPPLIER_COLUMNS
) -> DataFrame:
    """Return each file's missing header columns and data row count."""
    missing_cols = array_except(
        lit(list(columns)).cast("array<string>"), _parse_header()
    )
    return (
        csv_files.groupBy("file_name", missing_cols.alias("missing"))
        .agg(F.sum(size(_extract_data_lines())).alias("data_rows"))
        .select(
            "file_name",
            array_join("missing", ",").alias("missing_columns"),
            (size("missing") == 0).alias("is_complete"),
            "data_rows",
        )
    )


def _content_without_bom() -> Column:
    return regexp_replace("content", "\\A\ufeff", "")


def _parse_header() -> Column:
    return _split_fields(regexp_extract(_content_without_bom(), _LINE_PATTERN, 1))


def _extract_data_lines() -> Column:
    lines = regexp_extract_all(_content_without_bom(), lit(_LINE_PATTERN), 1)
    return F.filter(lines, lambda line, index: (index > 0) & (line != ""))


def _split_fields(line: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = substr(field, lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
