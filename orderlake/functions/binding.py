"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression used in an array lambda for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns without letting filter pushdown duplicate its evaluation."""
    return inline(array(struct_col))
