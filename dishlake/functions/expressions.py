"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, lit, transform


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer inlines a column that is referenced once, even into a lambda that runs per element.
    """
    return transform(array(value), body)[0]


def present(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_in(expression: str, values: Collection[int | str]) -> Column:
    """Build an ``IN`` predicate for thousands of values. ``isin`` makes a JVM call per value."""
    in_list = ", ".join(map(json.dumps, sorted(values)))
    return expr(f"{expression} IN ({in_list})") if values else lit(False)


def json_literal(value: Any, schema: str) -> Column:
    """Build a nested constant that the optimizer constant-folds into a single literal."""
    return from_json(lit(json.dumps(value)), schema)
