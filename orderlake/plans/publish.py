"""Register a warehouse in the Spark catalog so that other sessions can discover and query it.

Tables are registered as external tables over the warehouse directories. The catalog tracks no files
or partitions for them, so later writes are visible without re-registering. With a metastore they
persist across applications; without one, they are shared by the current application's sessions.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderlake.models.star import Models
from orderlake.models.views import build_staging_view_queries
from orderlake.operators.frames import create_small_dataframe
from orderlake.plans.refresh import write_marts
from orderlake.schemas import LONG, RAW_TABLES, STRING, schema
from orderlake.session import run_concurrently, setting
from orderlake.settings import DEFAULT_CALENDAR, Calendar
from orderlake.sources.files import HadoopPath
from orderlake.sources.tables import PartitionedTable, Table
from orderlake.sources.warehouse import MARTS, Warehouse

_PUBLISHED_COLUMNS_SCHEMA = schema(
    schema_name=STRING,
    object_name=STRING,
    column_name=STRING,
    object_type=STRING,
    data_type=STRING,
    row_count=LONG,
    null_count=LONG,
)


def publish_warehouse(
    warehouse: Warehouse,
    as_of: date,
    staging_schema: str = "staging",
    marts_schema: str = "marts",
    calendar: Calendar = DEFAULT_CALENDAR,
) -> None:
    """Rebuild the marts as of a date, skipping quality gates, then call ``register_warehouse``."""
    with Models(warehouse.read_raw, as_of, calendar).materialized(
        "stg_orders"
    ) as staged_models:
        write_marts(warehouse, staged_models, full_refresh=True)
    register_warehouse(warehouse, staging_schema, marts_schema)


def register_warehouse(
    warehouse: Warehouse, staging_schema: str = "staging", marts_schema: str = "marts"
) -> None:
    """Register the raw tables and staging views in one schema, and the marts in another.

    The views are not materialized. They query the current raw tables using the marts' as-of date.
    """
    spark = warehouse.spark
    for name, folder in ((staging_schema, "raw"), (marts_schema, "marts")):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
            raise ValueError(f"{name!r} cannot name a schema")
        schema_location = HadoopPath(spark, f"{warehouse.root}/{folder}").qualified()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {{home}}",
            home=schema_location,
        )

    for name in RAW_TABLES:
        _register_table(f"{staging_schema}.{name}", warehouse.raw(name))
    for name in MARTS:
        _register_table(f"{marts_schema}.{name}", warehouse.mart(name))
    refresh_days_path = warehouse.refresh_days.location.qualified().replace("`", "``")
    as_of_subquery = (
        f"(SELECT max_by(as_of, written_at) FROM parquet.`{refresh_days_path}`)"
    )
    for name, query in build_staging_view_queries(
        staging_schema, as_of_subquery
    ).items():
        spark.sql(f"CREATE OR REPLACE VIEW {staging_schema}.{name} AS {query}")


def profile_published_columns(spark: SparkSession, *schema_names: str) -> DataFrame:
    """Return the data type, row count and null count of every column in the given schemas."""

    def profile_table(table) -> list[tuple]:
        schema_name = table.namespace[0]
        df = spark.table(f"{schema_name}.{table.name}")
        row_count, *non_null_counts = df.agg(
            count("*"), *map(count, df.columns)
        ).first()
        object_type = "view" if table.tableType == "VIEW" else "table"
        return [
            (
                schema_name,
                table.name,
                column,
                object_type,
                data_type,
                row_count,
                row_count - non_null_count,
            )
            for (column, data_type), non_null_count in zip(df.dtypes, non_null_counts)
        ]

    tables = (
        table for name in schema_names for table in spark.catalog.listTables(name)
    )
    profiles = run_concurrently(
        spark, profile_table, [table for table in tables if not table.isTemporary]
    )
    return create_small_dataframe(
        spark,
        [row for profile in profiles for row in profile],
        _PUBLISHED_COLUMNS_SCHEMA,
    )


def _register_table(name: str, table: Table | PartitionedTable) -> None:
    spark = table.spark
    if spark.catalog.tableExists(name):
        # Only external tables can be dropped without deleting their data files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by something that is not an external table"
            )
        spark.sql(f"DROP TABLE {name}")
    table.location.make_folder()
    partition_clause = (
        f"PARTITIONED BY ({table.partition_by})"
        if isinstance(table, PartitionedTable)
        else ""
    )
    with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(
            f"CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet"
            f" OPTIONS (recursiveFileLookup {not partition_clause}) {partition_clause} LOCATION {{path}}",
            path=table.location.qualified(),
        )
