"""Ad-hoc SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dishlake.sources.warehouse import Warehouse

Parameters = Mapping[str, Any] | Sequence[Any] | None


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Parameters = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run a Spark SQL statement.

    ``parameters`` binds ``:name`` markers from a mapping or ``?`` markers from a sequence. They
    are bound as values, which prevents SQL injection. Naive datetimes are interpreted as UTC.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if isinstance(parameters, Mapping):
        return spark.sql(
            statement,
            {name: _to_sql_parameter(value) for name, value in parameters.items()},
        )
    return spark.sql(
        statement, [_to_sql_parameter(value) for value in parameters or ()]
    )


def query_warehouse(
    warehouse: Warehouse, statement: str, parameters: Parameters = None
) -> DataFrame:
    return run_sql(warehouse.spark, warehouse.read_all(), statement, parameters)


def _to_sql_parameter(value: Any) -> Any:
    """Convert datetimes to UTC strings, since the session time zone would shift a timestamp."""
    if not isinstance(value, datetime):
        return value
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return value.isoformat(" ")
