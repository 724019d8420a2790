"""Backfill each streaming job from the stored feeds or exports and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dishlake.queries.inputs import WorkingCopy
from dishlake.schema import PLATFORMS
from dishlake.sources.archive import EXPORT_ARCHIVE
from dishlake.sources.feeds import PLATFORM1_ORDERS, PLATFORM1_RATINGS, PLATFORM3_ORDERS
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table
from dishlake.sources.warehouse import Warehouse
from dishlake.streaming import reports
from dishlake.streaming.backfill import backfill_exports, backfill_feeds
from dishlake.streaming.live import LiveReport
from dishlake.streaming.orders import upsert_orders
from dishlake.streaming.reviews import (
    REVIEW_PAIRS,
    join_orders_with_reviews,
    write_pairs,
)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every export through the folder watcher and return all ratings."""
    working_copy = WorkingCopy.of(spark, data_dir)
    backfill_exports(working_copy.given(EXPORT_ARCHIVE), working_copy.warehouse)
    return working_copy.ratings()


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert platform 3's out-of-order stream and return that platform's orders."""
    working_copy = WorkingCopy.of(spark, data_dir)
    feed = PLATFORM3_ORDERS
    tables = {feed: working_copy.given(feed.table)}
    backfill_feeds(
        tables, lambda stream: upsert_orders(stream, working_copy.warehouse, feed)
    )
    return working_copy.orders(feed.platform_id(working_copy.given(PLATFORMS)))


def _run_streaming_report(
    spark: SparkSession, data_dir: str, report: LiveReport
) -> DataFrame:
    scratch = ScratchFolder(spark, "live")
    warehouse = Warehouse(spark, scratch.new_path("warehouse"))
    tables = {report.feed: read_table(spark, data_dir, report.feed.table)}
    backfill_feeds(tables, lambda stream: report.start(stream, warehouse))
    return warehouse.read(report.report)


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and revenue from a stream with late, duplicate and corrected orders."""
    return _run_streaming_report(spark, data_dir, reports.DAILY_ORDERS)


def stream_restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per restaurant from a stream that includes revised reviews."""
    return _run_streaming_report(spark, data_dir, reports.RESTAURANT_RATINGS)


def stream_rejection_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a restaurant's order rejection rate exceeded 20%."""
    return _run_streaming_report(spark, data_dir, reports.REJECTION_ALERTS)


def stream_review_order_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed review to its streamed order rows from the preceding week."""
    scratch = ScratchFolder(spark, "review-pairs")
    output_dir = scratch.new_path("pairs")
    feeds = (PLATFORM1_ORDERS, PLATFORM1_RATINGS)
    tables = {feed: read_table(spark, data_dir, feed.table) for feed in feeds}
    backfill_feeds(
        tables,
        lambda *streams: write_pairs(join_orders_with_reviews(*streams), output_dir),
    )
    return read_table(spark, output_dir, REVIEW_PAIRS)
