"""Query registry: discover each package's queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from orderlake.settings import Run

_PACKAGES = (
    "sources",
    "validation",
    "models",
    "quality",
    "reports",
    "learning",
    "plans",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in ``queries`` modules that match the query signature, keyed by name."""
    signature = {
        "spark": "SparkSession",
        "data_dir": "str",
        "run": "Run",
        "return": "DataFrame",
    }
    modules = [import_module(f"orderlake.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.get_annotations(function) == signature
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the named query on a snapshot as of the time of ``run``, which defaults to now."""
    return discover_queries()[name](spark, data_dir, run or Run())
