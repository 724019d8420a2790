"""Reports on all rating types, mostly built on ``ratings_by_restaurant`` or ``ratings_by_value``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from dishlake.frames import union_all
from dishlake.functions.measures import (
    HIGH_RATING,
    is_low_rating,
    mean,
    null_to_zero,
    percent,
    safe_divide,
)
from dishlake.functions.text import truncate_text
from dishlake.functions.times import timestamp_ntz_literal
from dishlake.reports.common import (
    RESTAURANT_DISPLAY_COLUMNS,
    RESTAURANT_SORT_COLUMNS,
    with_rank,
    top_n,
)
from dishlake.schema import ORDER_KEY

# Histogram band labels and their inclusive lower bounds. Lower ratings fall into LOWEST_BAND.
RATING_BANDS = {
    "4.5-5.0": 4.5,
    "4.0-4.4": 4.0,
    "3.5-3.9": 3.5,
    "3.0-3.4": 3.0,
    "2.5-2.9": 2.5,
    "2.0-2.4": 2.0,
}
LOWEST_BAND = "Below 2.0"


def ratings_by_restaurant(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("restaurant_id").agg(
        count("*").alias("review_count"),
        F.sum("rating_value").alias("rating_total"),
        F.max("rating_date").alias("last_rated_at"),
    )


def ratings_by_value(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating_value").agg(count("*").alias("review_count"))


def mean_rating() -> Column:
    return safe_divide("rating_total", "review_count")


def rating_stats(by_value: DataFrame) -> DataFrame:
    """Return the count, mean and range of ratings, with high and low counts and percentages."""

    def count_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col("review_count"))))

    value = col("rating_value")
    totals = by_value.agg(
        null_to_zero(F.sum("review_count")).alias("total_ratings"),
        safe_divide(F.sum(value * col("review_count")), F.sum("review_count")).alias(
            "avg_rating"
        ),
        F.min(value).alias("min_rating"),
        F.max(value).alias("max_rating"),
        count_where(value >= HIGH_RATING).alias("high_ratings"),
        count_where(is_low_rating()).alias("low_ratings"),
    )
    return totals.select(
        "*",
        percent("high_ratings", "total_ratings", places=1).alias("high_percent"),
        percent("low_ratings", "total_ratings", places=1).alias("low_percent"),
    )


def rating_distribution(by_value: DataFrame) -> DataFrame:
    """Return the count and percentage of ratings in each non-empty band, highest band first."""
    band_cases = (
        when(col("rating_value") >= lower_bound, label)
        for label, lower_bound in RATING_BANDS.items()
    )
    bands = by_value.groupBy(
        coalesce(*band_cases, lit(LOWEST_BAND)).alias("rating_range")
    ).agg(
        F.sum("review_count").alias("rating_count"),
        F.max("rating_value").alias("highest"),
    )
    share = percent(
        "rating_count", F.sum("rating_count").over(Window.partitionBy()), places=1
    )
    return with_rank(bands, [desc("highest")]).select(
        "rating_range", "place", "rating_count", share.alias("share_percent")
    )


def _get_rated_restaurants(
    by_restaurant: DataFrame, listed_restaurants: DataFrame, min_reviews: int
) -> DataFrame:
    eligible_df = by_restaurant.filter(col("review_count") >= min_reviews)
    return eligible_df.join(listed_restaurants, "restaurant_id").withColumn(
        "avg_rating", mean_rating()
    )


def _get_highest_rated(rated_df: DataFrame, limit: int) -> DataFrame:
    return top_n(
        rated_df,
        [desc("avg_rating"), desc("review_count"), *RESTAURANT_SORT_COLUMNS],
        limit,
    )


def _get_lowest_rated(rated_df: DataFrame, limit: int) -> DataFrame:
    return top_n(
        rated_df,
        ["avg_rating", "review_count", *map(desc, RESTAURANT_SORT_COLUMNS)],
        limit,
    )


def restaurant_ratings(
    by_restaurant: DataFrame,
    listed_restaurants: DataFrame,
    limit: int = 20,
    min_reviews: int = 3,
) -> DataFrame:
    """Return the highest-rated restaurants, breaking ties by descending review count."""
    top_rated_df = _get_highest_rated(
        _get_rated_restaurants(by_restaurant, listed_restaurants, min_reviews), limit
    )
    return top_rated_df.select(
        *RESTAURANT_DISPLAY_COLUMNS, "review_count", "avg_rating"
    )


def rated_extremes(
    by_restaurant: DataFrame,
    listed_restaurants: DataFrame,
    limit: int = 3,
    pool_size: int = 20,
    min_reviews: int = 3,
) -> DataFrame:
    """Return three rankings: top overall, bottom of the top ``pool_size``, and bottom overall."""
    rated_df = _get_rated_restaurants(by_restaurant, listed_restaurants, min_reviews)
    rankings = {
        "top": _get_highest_rated(rated_df, limit),
        f"bottom_of_top{pool_size}": _get_lowest_rated(
            _get_highest_rated(rated_df, pool_size), limit
        ),
        "bottom": _get_lowest_rated(rated_df, limit),
    }
    columns = [
        "place",
        "restaurant_id",
        "restaurant_name",
        "platform",
        "review_count",
        "avg_rating",
    ]
    return union_all(
        df.select(lit(name).alias("list_name"), *columns)
        for name, df in rankings.items()
    )


def platform_ratings(
    by_restaurant: DataFrame, listed_restaurants: DataFrame
) -> DataFrame:
    """Return review count and mean rating per rated platform, ranked by descending mean rating."""
    sum_exprs = (F.sum(name).alias(name) for name in ("review_count", "rating_total"))
    by_platform = (
        by_restaurant.join(listed_restaurants, "restaurant_id")
        .groupBy("platform")
        .agg(*sum_exprs)
    )
    rated_df = by_platform.withColumn("avg_rating", mean_rating())
    ranked_df = with_rank(rated_df, [desc("avg_rating"), "platform"])
    return ranked_df.select("platform", "place", "review_count", "avg_rating")


def recent_reviews(
    ratings: DataFrame,
    by_restaurant: DataFrame,
    listed_restaurants: DataFrame,
    limit: int = 5,
    max_comment_length: int = 80,
) -> DataFrame:
    """Return the most recent dated reviews of listed restaurants, with long comments truncated.

    If ``limit`` listed restaurants were rated at or after a cutoff time, no older review can be in
    the result. Filtering on that cutoff first keeps nearly all comments out of the join.
    """
    last_rated_df = by_restaurant.join(
        listed_restaurants, "restaurant_id", "left_semi"
    ).select("last_rated_at")
    has_enough_restaurants = count("last_rated_at") == limit
    cutoff_expr = when(has_enough_restaurants, F.min("last_rated_at")).otherwise(
        timestamp_ntz_literal(datetime.min)
    )
    cutoff = (
        last_rated_df.orderBy(desc("last_rated_at"))
        .limit(limit)
        .agg(cutoff_expr)
        .scalar()
    )
    candidates = ratings.filter(col("rating_date") >= cutoff)
    latest_reviews = top_n(
        candidates.join(listed_restaurants, "restaurant_id"),
        [desc("rating_date"), "rating_id"],
        limit,
    )
    return latest_reviews.select(
        "rating_id",
        *RESTAURANT_DISPLAY_COLUMNS[1:],
        "rating_value",
        truncate_text(col("review_comment"), max_comment_length).alias(
            "review_comment"
        ),
        "rating_date",
    )


def ratings_by_order_outcome(ratings: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ratings by platform and order status, or by the reason no order matched.

    Ratings with a null order id bypass the join to avoid skew from null join keys.
    """
    has_order_id = col("platform_order_id").isNotNull()
    outcomes = orders.select(*ORDER_KEY, "order_status", "total_delivery_time_minutes")
    joined_df = ratings.filter(has_order_id).join(outcomes, ORDER_KEY, "left")
    unmatched_reason = when(has_order_id, "order_missing").otherwise("no_order_id")
    return (
        joined_df.unionByName(ratings.filter(~has_order_id), allowMissingColumns=True)
        .groupBy(
            "platform_id", coalesce("order_status", unmatched_reason).alias("outcome")
        )
        .agg(
            count("*").alias("review_count"),
            count_if(is_low_rating()).alias("low_ratings"),
            mean("rating_value").alias("avg_rating"),
            mean("total_delivery_time_minutes").alias("avg_delivery_minutes"),
        )
    )
