"""Live report definitions: daily orders, restaurant ratings and rejection alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, min_by, when

from dishlake.frames import prevent_filter_pushdown
from dishlake.functions.expressions import present
from dishlake.functions.measures import is_low_rating, safe_divide
from dishlake.functions.statuses import status_from_label
from dishlake.functions.text import empty_to_null
from dishlake.functions.times import truncate_to_day, parse_timestamp
from dishlake.operators import staging
from dishlake.operators.normalize import trim_columns
from dishlake.operators.summaries import IncrementalAggregate
from dishlake.schema import MONEY, MONEY_TOTAL, RATING_DECIMAL, define_table
from dishlake.sources import feeds
from dishlake.sources.feeds import Feed
from dishlake.streaming.live import LiveReport

MIN_REVIEWS = 3
MIN_ALERT_ORDERS = 3
REJECTION_RATE_THRESHOLD = 0.2


def _stage_loadable_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    staged_df = staging.prepare_for_storage(
        staging.stage_feed(rows, feed, feed.integration())
    )
    return staged_df.filter(staging.is_loadable())


def _latest_value_aggregates(*columns: str) -> dict[str, Column]:
    return {
        "row_seq": F.max("row_seq"),
        **{name: max_by(name, "row_seq") for name in columns},
    }


def _finalize_daily_orders(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "avg_value": safe_divide("total_value", "valued_orders"),
            "total_value": when(col("valued_orders") > 0, col("total_value")),
        }
    )


# Order count and revenue per day. Orders are deduplicated, keeping the latest valid row.
DAILY_ORDERS = LiveReport(
    feed=feeds.PLATFORM2_ORDERS,
    details=define_table(
        "live_order_versions",
        platform_order_id="string",
        row_seq="bigint",
        order_datetime="timestamp_ntz",
        order_value=MONEY,
    ),
    key=["platform_order_id"],
    observe=lambda rows: _stage_loadable_rows(rows, feeds.PLATFORM2_ORDERS),
    reconcile=lambda: _latest_value_aggregates("order_datetime", "order_value"),
    summary=IncrementalAggregate(
        define_table(
            "live_day_totals",
            order_date="date",
            order_count="bigint",
            valued_orders="bigint",
            total_value=MONEY_TOTAL,
        ),
        ["order_date"],
        lambda: {
            "order_date": truncate_to_day("order_datetime"),
            "order_count": lit(1),
            "valued_orders": col("order_value").isNotNull(),
            "total_value": col("order_value"),
        },
    ),
    report=define_table(
        "live_daily_orders",
        order_date="date",
        order_count="bigint",
        avg_value="double",
        total_value=MONEY_TOTAL,
    ),
    present=_finalize_daily_orders,
)


def _extract_reviews(rows: DataFrame) -> DataFrame:
    return _stage_loadable_rows(rows, feeds.PLATFORM1_RATINGS).withColumn(
        "first_seq", col("row_seq")
    )


def _finalize_ratings(totals: DataFrame) -> DataFrame:
    eligible_df = totals.filter(col("review_count") >= MIN_REVIEWS)
    return eligible_df.withColumn(
        "avg_rating", safe_divide("rating_total", "review_count")
    )


# Average rating per restaurant name. Each review takes its restaurant from its earliest row and
# its rating from its latest row.
RESTAURANT_RATINGS = LiveReport(
    feed=feeds.PLATFORM1_RATINGS,
    details=define_table(
        "live_review_versions",
        platform_order_id="string",
        first_seq="bigint",
        restaurant_name="string",
        row_seq="bigint",
        rating_value=RATING_DECIMAL,
    ),
    key=["platform_order_id"],
    observe=_extract_reviews,
    reconcile=lambda: {
        "first_seq": F.min("first_seq"),
        "restaurant_name": min_by("restaurant_name", "first_seq"),
        **_latest_value_aggregates("rating_value"),
    },
    summary=IncrementalAggregate(
        define_table(
            "live_rating_totals",
            restaurant_name="string",
            review_count="bigint",
            low_ratings="bigint",
            rating_total="decimal(20,2)",
        ),
        ["restaurant_name"],
        lambda: {
            "review_count": lit(1),
            "low_ratings": is_low_rating(),
            "rating_total": col("rating_value"),
        },
    ),
    report=define_table(
        "live_restaurant_ratings",
        restaurant_name="string",
        review_count="bigint",
        low_ratings="bigint",
        avg_rating="double",
    ),
    present=_finalize_ratings,
)


def _extract_rejections(rows: DataFrame) -> DataFrame:
    trimmed_df = trim_columns(
        rows, "restaurant", "order_ref", "time_ordered", "order_status"
    )
    orders_df = trimmed_df.select(
        empty_to_null(col("restaurant")).alias("restaurant_name"),
        parse_timestamp(col("time_ordered")).cast("date").alias("order_date"),
        empty_to_null(col("order_ref")).alias("platform_order_id"),
        (status_from_label(col("order_status")) != "COMPLETED").alias("was_rejected"),
    )
    return prevent_filter_pushdown(orders_df).filter(present(*orders_df.columns))


def _finalize_alerts(totals: DataFrame) -> DataFrame:
    has_min_orders = col("total_orders") >= MIN_ALERT_ORDERS
    rejection_rate = safe_divide("rejected_orders", "total_orders")
    return totals.filter(has_min_orders & (rejection_rate > REJECTION_RATE_THRESHOLD))


_RESTAURANT_DAY_TYPES = {"restaurant_name": "string", "order_date": "date"}
_REJECTION_COUNT_TYPES = {
    **_RESTAURANT_DAY_TYPES,
    "total_orders": "bigint",
    "rejected_orders": "bigint",
}

# Days on which a restaurant's rejection rate exceeds the threshold. An order counts as rejected
# if any of its rows is marked as rejected.
REJECTION_ALERTS = LiveReport(
    feed=feeds.PLATFORM1_ORDERS,
    details=define_table(
        "live_order_rejections",
        **_RESTAURANT_DAY_TYPES,
        platform_order_id="string",
        was_rejected="boolean",
    ),
    key=[*_RESTAURANT_DAY_TYPES, "platform_order_id"],
    observe=_extract_rejections,
    reconcile=lambda: {"was_rejected": bool_or("was_rejected")},
    summary=IncrementalAggregate(
        define_table("live_rejection_totals", **_REJECTION_COUNT_TYPES),
        list(_RESTAURANT_DAY_TYPES),
        lambda: {"total_orders": lit(1), "rejected_orders": col("was_rejected")},
    ),
    report=define_table("live_rejection_alerts", **_REJECTION_COUNT_TYPES),
    present=_finalize_alerts,
)
