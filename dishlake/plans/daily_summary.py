"""A materialized daily sales summary that each load updates incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dishlake.functions.times import truncate_to_day
from dishlake.operators.summaries import IncrementalAggregate
from dishlake.schema import MONEY_TOTAL, ORDERS, Table, define_table
from dishlake.sources.warehouse import Transaction, Warehouse

DAY_KEY = ["platform_id", "order_date"]
# The order columns that the summary depends on.
SUMMARY_INPUT_COLUMNS = ("order_datetime", "order_value")
DAILY_SALES = define_table(
    "daily_sales",
    platform_id="bigint",
    order_date="date",
    order_count="bigint",
    total_value=MONEY_TOTAL,
)
# Deltas from the latest load, for each day that it changed.
DAILY_SALES_CHANGES = Table("daily_sales_changes", DAILY_SALES.types)

_DAILY_SALES_AGGREGATE = IncrementalAggregate(
    DAILY_SALES,
    DAY_KEY,
    lambda: {
        "order_date": truncate_to_day("order_datetime"),
        "order_count": lit(1),
        "total_value": col("order_value"),
    },
)


def build_daily_sales(warehouse: Warehouse) -> None:
    """Aggregate all stored orders that have a timestamp by platform and day.

    Once the summary exists, every order load updates it in the same transaction.
    """
    with warehouse.change() as txn:
        txn.replace(DAILY_SALES, _DAILY_SALES_AGGREGATE.of(warehouse.read(ORDERS)))


def refresh_daily_sales(txn: Transaction, before: DataFrame, after: DataFrame) -> None:
    """Update the daily totals by subtracting a load's ``before`` rows and adding its ``after`` rows."""
    txn.replace(DAILY_SALES_CHANGES, _DAILY_SALES_AGGREGATE.difference(before, after))
    deltas = txn.read(DAILY_SALES_CHANGES)
    txn.merge(
        DAILY_SALES,
        deltas.select(*DAY_KEY),
        lambda stored: _DAILY_SALES_AGGREGATE.updated(stored, deltas),
    )
