"""A normalised view of a documents table, shared by all corpus operators.

Unless an operator documents otherwise:

- A null text is treated as an empty string, and a null ``doc_id`` as the largest id.
- Rows with duplicate ids are all processed. Rows with the same id and text get the same result.
- Extra columns pass through, regardless of their names. An input column with the same name as an
  output column (case-insensitive) is overwritten.
- An empty table gives an empty result with the usual schema.
- Texts are never split or truncated, so each text must fit in a single task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when, xxhash64

from orderlake.session import apply_defaults

MAX_DOC_ID = 2**63 - 1

# ``doc`` is the id and ``variant`` a hash of the text. Neither is nullable, so results can be
# joined back to their input rows even when ids are missing or duplicated.
ROW_KEY = ["doc", "variant"]


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


class Corpus:
    """Documents with columns aliased by position to avoid collisions with operator columns."""

    def __init__(self, docs: DataFrame) -> None:
        self.spark = apply_defaults(docs.sparkSession)
        self._names = {f"input_{i}": name for i, name in enumerate(docs.columns)}
        self.text = coalesce(self["text"], lit(""))
        self.rows = docs.toDF(*self._names).select(
            "*",
            coalesce(self["doc_id"].cast("long"), lit(MAX_DOC_ID)).alias("doc"),
            xxhash64(self.text).alias("variant"),
        )

    def __getitem__(self, name: str) -> Column:
        """Resolve an input column by name, for use on ``rows`` or a DataFrame derived from it."""
        for alias, input_name in self._names.items():
            if input_name.lower() == name.lower():
                return col(alias)
        raise ValueError(f"the documents have no column {name!r}")

    def result(self, rows: DataFrame, **new_columns: Column) -> DataFrame:
        """Select input columns under their original names, and add or overwrite ``new_columns``."""
        pending = dict(new_columns)
        columns = []
        for alias, name in self._names.items():
            if name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
            elif name.lower() not in new_columns:
                columns.append(col(alias).alias(name))
        return rows.select(
            *columns, *(value.alias(name) for name, value in pending.items())
        )

    def rewritten(
        self, rows: DataFrame, text: Column, **new_columns: Column
    ) -> DataFrame:
        """Like ``result``, but also replace non-null texts and recompute ``n_chars`` if present."""
        rows = rows.withColumn("new_text", when(self["text"].isNotNull(), text))
        updates = {"text": col("new_text")}
        if "n_chars" in map(str.lower, self._names.values()):
            updates["n_chars"] = length("new_text").cast("long")
        return self.result(rows, **updates, **new_columns)
