"""Write a resolved batch to the restaurants, orders and ratings tables within a transaction.

Each fact table is scanned once, pruned to the batch's platforms and the columns the merge needs.
The same scan identifies the data files that contain matched rows, and only those are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from dishlake.frames import skew_safe_join
from dishlake.integrations.model import Integration
from dishlake.operators.identity.resolver import Resolution
from dishlake.operators.merge import (
    UPDATABLE_RATING_COLUMNS,
    upsert_orders,
    upsert_ratings,
)
from dishlake.plans.daily_summary import (
    DAILY_SALES,
    SUMMARY_INPUT_COLUMNS,
    refresh_daily_sales,
)
from dishlake.schema import ORDER_KEY, ORDERS, RATING_KEY, RATINGS, RESTAURANTS, Table
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import empty_table
from dishlake.sources.warehouse import Transaction


def build_table_writers(
    change: Transaction,
    staged: DataFrame,
    resolution: Resolution,
    integrations: Sequence[Integration],
    scratch: ScratchFolder,
) -> list[Callable[[], None]]:
    """Return one independent writer for each table that the integrations target."""
    writers = [partial(write_restaurants, change, resolution)]
    for target, write_fn in (("orders", write_orders), ("ratings", write_ratings)):
        if platform_ids := {
            i.platform_id for i in integrations if target in i.target_tables
        }:
            incoming = resolution.assign(staged.filter(f"to_{target}"))
            writers.append(partial(write_fn, change, incoming, platform_ids, scratch))
    return writers


def write_restaurants(change: Transaction, resolution: Resolution) -> None:
    change.merge(
        RESTAURANTS, resolution.changes.select("restaurant_id"), resolution.merged
    )


def write_orders(
    change: Transaction,
    incoming: DataFrame,
    platform_ids: Collection[int],
    scratch: ScratchFolder,
    table: Table = ORDERS,
) -> None:
    """Upsert orders for the given platforms, and refresh the daily summary if it exists."""
    has_summary = change.warehouse.has(DAILY_SALES)
    required_columns = [
        "order_id",
        "created_at",
        *(SUMMARY_INPUT_COLUMNS if has_summary else ()),
    ]
    stored = change.locate(table, platform_ids).select(
        *ORDER_KEY, *required_columns, "file"
    )
    matched, count = scratch.keep_counted(
        get_matching_stored_rows(stored, incoming, ORDER_KEY), "restated"
    )
    upserts = upsert_orders(
        _fill_missing_columns(matched, table), incoming, change.highest_id(table)
    )
    written = change.upsert(table, upserts, matched.select("order_id", "file"), count)
    if has_summary:
        refresh_daily_sales(change, matched, written)


def write_ratings(
    change: Transaction,
    incoming: DataFrame,
    platform_ids: Collection[int],
    scratch: ScratchFolder,
    table: Table = RATINGS,
) -> None:
    """Upsert ratings for the given platforms."""
    stored = change.locate(table, platform_ids).drop(*UPDATABLE_RATING_COLUMNS)
    matched, count = scratch.keep_counted(
        get_matching_stored_rows(stored, incoming, RATING_KEY), "restated"
    )
    upserts = upsert_ratings(
        _fill_missing_columns(matched, table),
        incoming,
        change.highest_id(table),
        scratch,
    )
    change.upsert(table, upserts, matched.select("rating_id", "file"), count)


def get_matching_stored_rows(
    stored: DataFrame, incoming: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``incoming``. Small key sets are broadcast."""
    return skew_safe_join(stored, incoming.select(*join_keys).distinct(), join_keys)


def _fill_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Align ``df`` with the table schema, filling the columns that were not read with nulls."""
    empty_df = empty_table(df.sparkSession, table)
    return empty_df.unionByName(df.drop("file"), allowMissingColumns=True)
