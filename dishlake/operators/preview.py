"""Dry-run a load to report how each order would change, without writing anything."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, struct, when

from dishlake.functions.measures import null_to_zero
from dishlake.operators.merge import get_latest_per_key
from dishlake.schema import ORDER_KEY, ORDER_VALUE_TYPES

_COMPARED_COLUMNS = sorted(["restaurant_name", *ORDER_VALUE_TYPES])


def preview_order_changes(
    staged_df: DataFrame, stored_orders_df: DataFrame
) -> DataFrame:
    """Classify each staged order as an insert, update or unchanged, and list the changed columns.

    ``stored_orders_df`` must include each order's ``restaurant_name``.
    """
    version_count = count("*").alias("version_count")
    latest_df = get_latest_per_key(
        staged_df.filter("to_orders"),
        ORDER_KEY,
        _COMPARED_COLUMNS,
        "row_seq",
        version_count,
    )
    before_df = stored_orders_df.select(
        *ORDER_KEY, struct(*_COMPARED_COLUMNS).alias("before")
    )

    before = col("before")
    changed_columns = (
        when(~col(name).eqNullSafe(before[name]), name) for name in _COMPARED_COLUMNS
    )
    is_update = before.isNotNull() & (col("differing") != "")
    change_kind = (
        when(before.isNull(), "insert").when(is_update, "update").otherwise("unchanged")
    )
    value_change = null_to_zero("order_value") - null_to_zero(before["order_value"])
    return (
        latest_df.join(before_df, ORDER_KEY, "left")
        .withColumn("differing", concat_ws(",", *changed_columns))
        .select(
            "platform_order_id",
            "version_count",
            change_kind.alias("change_kind"),
            when(is_update, col("differing")).alias("changed_columns"),
            value_change.cast("decimal(11,2)").alias("value_change"),
        )
    )
