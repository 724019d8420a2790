"""Load the raw feeds into a working copy of the warehouse, and refresh derived tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dishlake.frames import union_all
from dishlake.functions.measures import sum_money
from dishlake.integrations.model import (
    Integration,
    collect_integrations,
    find_integration,
)
from dishlake.operators import staging
from dishlake.operators.preview import preview_order_changes
from dishlake.plans import daily_summary
from dishlake.plans.feeds import load_feed
from dishlake.plans.yearly import write_orders_by_year
from dishlake.queries.inputs import WorkingCopy
from dishlake.reports import feeds as feed_checks
from dishlake.reports.common import with_restaurant_name
from dishlake.schema import INTEGRATIONS, ORDERS, PLATFORMS, RESTAURANTS
from dishlake.sources import feeds
from dishlake.sources.feeds import Feed
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table, read_tables

# Feed columns whose slash-separated dates are always parsed month-first.
MONTH_FIRST_COLUMNS = {
    feeds.PLATFORM1_ORDERS: "time_ordered",
    feeds.PLATFORM1_RATINGS: "rating_date",
    feeds.PLATFORM2_ORDERS: "order_date",
}


def _load_platform_feed(
    working_copy: WorkingCopy, feed: Feed, integration: Integration | None = None
) -> int:
    """Load the feed for the platform it is named after, and return that platform's id."""
    platform_id = feed.platform_id(working_copy.given(PLATFORMS))
    integration = replace(integration or feed.integration(), platform_id=platform_id)
    load_feed(working_copy.warehouse, feed, working_copy.given(feed.table), integration)
    return platform_id


def feed_platform1_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform 1's order history using its registered mapping, and return its orders."""
    working_copy = WorkingCopy.of(spark, data_dir)
    feed = feeds.PLATFORM1_ORDERS
    integrations = collect_integrations(working_copy.given(INTEGRATIONS))
    return working_copy.orders(
        _load_platform_feed(
            working_copy, feed, find_integration(integrations, feed.definition.name)
        )
    )


def feed_platform1_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform 1's review feed, and return its ratings."""
    working_copy = WorkingCopy.of(spark, data_dir)
    return working_copy.ratings(
        _load_platform_feed(working_copy, feeds.PLATFORM1_RATINGS)
    )


def feed_platform2_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform 2's feed, which has separate date and time columns, and return its orders."""
    working_copy = WorkingCopy.of(spark, data_dir)
    return working_copy.orders(
        _load_platform_feed(working_copy, feeds.PLATFORM2_ORDERS)
    )


def feed_platform3_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform 3's feed, which has day-first dates and discounts, and return its orders."""
    working_copy = WorkingCopy.of(spark, data_dir)
    return working_copy.orders(
        _load_platform_feed(working_copy, feeds.PLATFORM3_ORDERS)
    )


def feed_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the orders that platform 3's feed would insert or update, without writing anything."""
    feed = feeds.PLATFORM3_ORDERS
    raw_df, orders, restaurants, platforms = read_tables(
        spark, data_dir, feed.table, ORDERS, RESTAURANTS, PLATFORMS
    )
    platform_id = feed.platform_id(platforms)
    staged = staging.prepare_for_storage(
        staging.stage_feed(raw_df, feed, feed.integration(platform_id))
    )
    platform_orders = orders.filter(col("platform_id") == platform_id)
    return preview_order_changes(
        staged, with_restaurant_name(platform_orders, restaurants)
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders in each order feed for which an older export would overwrite a newer one."""

    def check_feed(feed: Feed) -> DataFrame:
        raw_df = read_table(spark, data_dir, feed.table)
        staged = staging.stage_feed(raw_df, feed, feed.integration(), "exported_at")
        return _with_feed_name(
            feed, feed_checks.find_stale_overwrites(staging.prepare_for_storage(staged))
        )

    return union_all(map(check_feed, feeds.ORDER_FEEDS))


def swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed rows that are future-dated because a day-first date was parsed month-first."""
    return union_all(
        _with_feed_name(
            feed,
            feed_checks.find_swapped_dates(
                read_table(spark, data_dir, feed.table), column
            ),
        )
        for feed, column in MONTH_FIRST_COLUMNS.items()
    )


def _with_feed_name(feed: Feed, df: DataFrame) -> DataFrame:
    return df.select(lit(feed.name).alias("table_name"), "*")


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load platform 3's feed and return the refreshed daily sales summary, flagging changed rows."""
    working_copy = WorkingCopy.of(spark, data_dir)
    feed = feeds.PLATFORM3_ORDERS
    daily_summary.build_daily_sales(working_copy.warehouse)
    load_feed(working_copy.warehouse, feed, working_copy.given(feed.table))
    changes = working_copy.warehouse.read(daily_summary.DAILY_SALES_CHANGES)
    changed_keys = changes.select(*daily_summary.DAY_KEY, lit(True).alias("is_changed"))
    daily_sales = working_copy.warehouse.read(daily_summary.DAILY_SALES)
    return daily_sales.join(changed_keys, daily_summary.DAY_KEY, "left").fillna(False)


def orders_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders partitioned by year, and return statistics per partition and platform."""
    path = ScratchFolder(spark, "yearly").new_path("orders")
    written = write_orders_by_year(read_table(spark, data_dir, ORDERS), path)
    return written.groupBy("partition_name", "platform_id").agg(
        count("*").alias("order_count"),
        sum_money("order_value").alias("total_value"),
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"),
    )
