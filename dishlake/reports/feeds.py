"""Data quality checks for raw feed issues that would silently corrupt data on load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from dishlake.frames import prevent_filter_pushdown
from dishlake.functions.text import trim_whitespace
from dishlake.functions.times import parse_timestamp, swap_day_and_month
from dishlake.schema import ORDER_VALUE_TYPES


def find_stale_overwrites(staged_df: DataFrame) -> DataFrame:
    """Find orders for which an older export would overwrite the values of a newer one.

    Loads apply rows in ``row_seq`` order, not by ``exported_at``, so resending an old export
    reverts later corrections. Orders are excluded if both rows have the same values.
    """
    values = struct("restaurant_name", *ORDER_VALUE_TYPES).alias("values")
    version = struct("exported_at", "row_seq", values)
    versions = (
        staged_df.filter("to_orders")
        .groupBy("platform_order_id")
        .agg(max_by(version, "row_seq").alias("kept"), F.max(version).alias("lost"))
    )
    last_loaded = col("kept")
    last_exported = col("lost")
    is_stale = (last_loaded["exported_at"] < last_exported["exported_at"]) & (
        last_loaded["values"] != last_exported["values"]
    )
    return versions.filter(is_stale).select(
        "platform_order_id",
        last_loaded["row_seq"].alias("kept_row"),
        last_loaded["exported_at"].alias("kept_exported_at"),
        last_exported["row_seq"].alias("lost_row"),
        last_exported["exported_at"].alias("lost_exported_at"),
    )


def find_swapped_dates(df: DataFrame, column: str) -> DataFrame:
    """Find rows where a day-first date in ``column`` would be misparsed as month-first.

    A date is flagged if it falls after ``exported_at`` as parsed, but not with day and month swapped.
    """
    date_text = col("cell")
    exported_at = col("exported_at")
    slash_dates_df = df.filter(col(column).contains("/")).withColumn(
        "cell", trim_whitespace(column)
    )
    parsed_df = slash_dates_df.select(
        "row_seq",
        exported_at,
        date_text,
        parse_timestamp(date_text).alias("read_as"),
        parse_timestamp(swap_day_and_month(date_text)).alias("meant"),
    )
    is_swapped = (col("read_as") > exported_at) & (col("meant") <= exported_at)
    return prevent_filter_pushdown(parsed_df).filter(is_swapped)
