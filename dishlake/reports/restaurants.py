"""Reports that return every restaurant, brand or fact instead of a top-N subset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from dishlake.functions.expressions import present
from dishlake.functions.measures import is_failed, sum_money, null_to_zero, safe_divide
from dishlake.functions.times import truncate_to_month
from dishlake.operators.numbering import with_running_totals
from dishlake.reports.common import select_platform_names
from dishlake.reports.ratings import mean_rating, ratings_by_restaurant
from dishlake.reports.sales import failure_rate, revenue, sales_by_restaurant
from dishlake.schema import MONEY
from dishlake.sources.scratch import ScratchFolder


def with_activity_totals(
    restaurants: DataFrame, orders: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Add order and rating totals to each restaurant, pre-aggregated to avoid join fan-out."""
    return (
        restaurants.join(sales_by_restaurant(orders), "restaurant_id", "left")
        .join(ratings_by_restaurant(ratings), "restaurant_id", "left")
        .fillna(0, ["order_count", "review_count"])
    )


def enrich_facts(
    orders: DataFrame, ratings: DataFrame, restaurant_dim: DataFrame
) -> DataFrame:
    """Union orders and ratings, then inner join to add the restaurant and platform names."""

    def select_facts(
        df: DataFrame, fact_kind: str, value_col: str, time_col: str
    ) -> DataFrame:
        return df.select(
            lit(fact_kind).alias("fact_kind"),
            col(f"{fact_kind}_id").alias("fact_id"),
            "restaurant_id",
            col(value_col).cast(MONEY).alias("fact_value"),
            col(time_col).alias("fact_time"),
        )

    facts = select_facts(orders, "order", "order_value", "order_datetime").union(
        select_facts(ratings, "rating", "rating_value", "rating_date")
    )
    return facts.join(restaurant_dim, "restaurant_id").select(
        "fact_kind", "fact_id", "restaurant_name", "platform", "fact_value", "fact_time"
    )


def active_restaurants(restaurants: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the restaurants with at least one order."""
    active_ids = orders.select("restaurant_id").distinct()
    return restaurants.join(active_ids, "restaurant_id", "left_semi").drop("created_at")


def platform_coverage(
    platforms: DataFrame, restaurants: DataFrame, orders: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count orders and ratings per restaurant, keeping inactive restaurants and empty platforms."""
    platform_names = select_platform_names(platforms)
    activity = with_activity_totals(
        restaurants.join(platform_names, "platform_id"), orders, ratings
    )
    empty_platforms = platform_names.join(
        restaurants.select("platform_id").distinct(), "platform_id", "left_anti"
    )
    return activity.unionByName(empty_platforms, allowMissingColumns=True).select(
        "platform",
        "restaurant_id",
        "restaurant_name",
        null_to_zero("order_count").alias("order_count"),
        null_to_zero("review_count").alias("rating_count"),
        "last_order_at",
    )


def restaurant_scorecard(
    restaurant_dim: DataFrame,
    orders: DataFrame,
    ratings: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Return each restaurant's sales, timing and rating metrics and its revenue rank by platform.

    A ranking window would sort a whole platform in one task, so the rank is derived from a running
    count over the distinct revenue values instead.
    """
    scorecards = with_activity_totals(restaurant_dim, orders, ratings).select(
        *restaurant_dim.columns,
        "order_count",
        revenue().alias("total_revenue"),
        failure_rate().alias("failure_rate_percent"),
        "avg_wait_time",
        "avg_prep_time",
        "review_count",
        mean_rating().alias("avg_rating"),
    )
    scorecards = scratch.keep(scorecards, "scorecards")
    rank_keys = ["platform", "total_revenue"]
    revenue_counts = (
        scorecards.groupBy(*rank_keys)
        .count()
        .withColumn("descending", -col("total_revenue"))
    )
    running_counts = with_running_totals(
        revenue_counts, "descending", ["platform"], at_least=col("count")
    )
    ranks = running_counts.select(
        *rank_keys, (col("at_least") - col("count") + 1).alias("revenue_rank")
    )
    return scorecards.join(ranks, rank_keys).select(*scorecards.columns, "revenue_rank")


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Aggregate orders by restaurant and month, comparing revenue to the prior calendar month."""
    monthly_totals = (
        orders.filter(present("order_datetime"))
        .groupBy(
            "restaurant_id", truncate_to_month("order_datetime").alias("order_month")
        )
        .agg(
            count("*").alias("order_count"),
            count_if(is_failed()).alias("failed_orders"),
            null_to_zero(sum_money("order_value")).alias("total_revenue"),
        )
    )
    month_window = Window.partitionBy("restaurant_id").orderBy("order_month")
    is_consecutive = lag("order_month").over(month_window) == add_months(
        "order_month", -1
    )
    previous_revenue = when(is_consecutive, lag("total_revenue").over(month_window))
    return monthly_totals.withColumn("previous_revenue", previous_revenue).withColumn(
        "revenue_ratio", safe_divide("total_revenue", "previous_revenue")
    )


def normalized_brand_name() -> Column:
    """Lowercase and trim the restaurant name, collapsing repeated spaces."""
    return trim(regexp_replace(lower("restaurant_name"), " +", " "))


def brands_across_platforms(
    restaurants: DataFrame, orders: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return per-platform metrics for brands on multiple platforms, matched by normalized name."""
    brand_totals = (
        with_activity_totals(restaurants, orders, ratings)
        .groupBy(normalized_brand_name().alias("brand"), "platform_id")
        .agg(
            count("*").alias("restaurant_count"),
            null_to_zero(sum_money("total_value")).alias("total_revenue"),
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "review_count", "rating_total")
            ),
        )
    )
    # Each brand now has one row per platform, so common names can't skew the window partitions.
    brand_window = Window.partitionBy("brand")
    brand_metrics = brand_totals.select(
        "brand",
        "platform_id",
        "restaurant_count",
        "order_count",
        "total_revenue",
        safe_divide("total_revenue", F.sum("total_revenue").over(brand_window)).alias(
            "revenue_share"
        ),
        mean_rating().alias("avg_rating"),
        count("*").over(brand_window).alias("platforms"),
    )
    return brand_metrics.filter(col("platforms") >= 2).drop("platforms")
