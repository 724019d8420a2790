"""Clean raw feed values, with one job per type of conversion. No job filters out rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishlake.frames import union_all
from dishlake.functions import conversions, numbers, statuses, text, times
from dishlake.integrations.model import collect_integrations, find_integration
from dishlake.operators.normalize import (
    convert_columns,
    preview_transforms,
    profile_feed,
    trim_columns,
)
from dishlake.operators.staging import stage_feed
from dishlake.schema import INTEGRATIONS
from dishlake.sources.feeds import (
    FEEDS,
    PLATFORM1_ORDERS,
    PLATFORM1_RATINGS,
    PLATFORM2_ORDERS,
    PLATFORM3_ORDERS,
    Feed,
)
from dishlake.sources.tables import read_table

DURATION_COLUMNS = (
    "time_to_confirm",
    "courier_waiting",
    "total_delivery_time",
    "prep_handoff_time",
)
PREVIEW_COLUMNS = (
    "order_status",
    "completed",
    "time_ordered",
    "total_delivery_time",
    "fulfilment_type",
)


def _cells(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed with whitespace trimmed. Unused columns are pruned, so they cost nothing."""
    return trim_columns(read_table(spark, data_dir, feed.table), *feed.cell_columns)


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim review fields, convert empty strings to null, and add two default-filled comments."""
    comment = col("review_comment")
    columns = ("restaurant", "external_id", "order_ref", "review_comment")
    return _cells(spark, data_dir, PLATFORM1_RATINGS).select(
        "row_seq",
        *(text.empty_to_null(col(name)).alias(name) for name in columns),
        comment.alias("comment_or_empty"),
        text.fill_blank(comment).alias("comment_or_unknown"),
    )


def normalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts and counts from strings containing currency symbols, separators and words."""
    columns = ("order_value", "discount_amount", "basket_size")
    raw_df = read_table(spark, data_dir, PLATFORM3_ORDERS.table).select(
        "row_seq", *columns
    )
    return convert_columns(raw_df, dict.fromkeys(columns, conversions.TYPES["number"]))


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the completion flag both as a truthy value and as an exact marker match."""
    flag = col("completed")
    return _cells(spark, data_dir, PLATFORM1_ORDERS).select(
        "row_seq",
        text.is_truthy(flag).alias("is_on"),
        text.equals_marker(flag).alias("is_marked"),
    )


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ISO or month-first order timestamps, returning null for invalid values."""
    order_datetime = times.parse_timestamp(col("time_ordered")).alias("order_datetime")
    return _cells(spark, data_dir, PLATFORM1_ORDERS).select("row_seq", order_datetime)


def normalize_enums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fulfilment type to its canonical enum value and to a warehouse delivery type."""
    fulfilment_type = col("fulfilment_type")
    return _cells(spark, data_dir, PLATFORM1_ORDERS).select(
        "row_seq",
        text.normalize_enum_value(fulfilment_type, ["Delivery", "Pickup"]).alias(
            "enum_value"
        ),
        statuses.delivery_type(fulfilment_type).alias("delivery_type"),
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the four duration columns and parse them as whole minutes, flagging invalid values."""
    raw_df = read_table(spark, data_dir, PLATFORM1_ORDERS.table)
    unpivoted = raw_df.unpivot(
        "row_seq", list(DURATION_COLUMNS), "column_name", "minutes"
    )
    whole_minutes = col("minutes").try_cast("bigint")
    is_overflow = col("minutes").isNotNull() & whole_minutes.isNull()
    return convert_columns(unpivoted, {"minutes": conversions.DURATION}).select(
        "row_seq",
        "column_name",
        whole_minutes.alias("whole_minutes"),
        (col("minutes_is_error") | is_overflow).alias("is_error"),
    )


def uk_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse day-first order timestamps, flagging invalid values."""
    raw_df = read_table(spark, data_dir, PLATFORM3_ORDERS.table).select(
        "row_seq", "order_datetime"
    )
    converted = convert_columns(
        raw_df, {"order_datetime": conversions.DAY_FIRST_TIMESTAMP}
    )
    return converted.withColumnRenamed("order_datetime_is_error", "is_error")


def combine_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the date and time-of-day columns into a single order timestamp."""
    trimmed = _cells(spark, data_dir, PLATFORM2_ORDERS)
    parsed = trimmed.withColumn("order_date", times.parse_timestamp(col("order_date")))
    order_datetime = times.with_time_of_day(col("order_date"), col("order_minute"))
    return parsed.select("row_seq", order_datetime.alias("order_datetime"))


def accept_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the auto-accept value to an integer percentage label and to a status."""
    auto_accept = col("auto_accept")
    return _cells(spark, data_dir, PLATFORM2_ORDERS).select(
        "row_seq",
        conversions.PERCENT_LABEL(auto_accept).alias("percent_label"),
        statuses.auto_accept_status(auto_accept).alias("auto_accept_status"),
    )


def status_platform1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive platform 1's order status from its status column, plus the fallback used without it."""
    is_completed = text.equals_marker(col("completed"))
    fallback = statuses.status_from_canceller(col("cancelled_by"), is_completed)
    return _cells(spark, data_dir, PLATFORM1_ORDERS).select(
        "row_seq",
        statuses.status_from_label(col("order_status")).alias("mapped_status"),
        fallback.alias("fallback_status"),
    )


def status_platform2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive platform 2's order status from its registered mapping and from its wait time.

    The built-in mapping has no prep time, so every order is marked completed. ``status_from_wait``
    shows the status that would result from mapping the wait time column to prep time.
    """
    feed = PLATFORM2_ORDERS
    integrations = collect_integrations(read_table(spark, data_dir, INTEGRATIONS))
    integration = find_integration(integrations, feed.definition.name)
    status_from_wait = statuses.status_from_prep_time(
        col("restaurant_wait_time_minutes")
    )
    staged = stage_feed(read_table(spark, data_dir, feed.table), feed, integration)
    return staged.select(
        "row_seq", "order_status", status_from_wait.alias("status_from_wait")
    )


def status_platform3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive platform 3's order status from its cancellation counts and raw status column."""
    status = statuses.status_from_counters(
        numbers.parse_amount(col("customer_cancelled")),
        numbers.parse_amount(col("partner_cancelled")),
        col("order_status"),
    )
    return _cells(spark, data_dir, PLATFORM3_ORDERS).select(
        "row_seq", status.alias("order_status")
    )


def named_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each named transform, plus an unknown one, on ``PREVIEW_COLUMNS``' distinct values."""
    raw_df = read_table(spark, data_dir, PLATFORM1_ORDERS.table)
    return preview_transforms(
        raw_df, PREVIEW_COLUMNS, [*conversions.TRANSFORMS, "upperCase"]
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw feed column for values that are blank, padded, lost in parsing or rejected."""
    integrations = collect_integrations(read_table(spark, data_dir, INTEGRATIONS))
    return union_all(
        profile_feed(
            read_table(spark, data_dir, feed.table),
            feed,
            find_integration(integrations, feed.definition.name),
        )
        for feed in FEEDS
    )
