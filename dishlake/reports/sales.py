"""Sales reports. Order values are summed across currencies without conversion.

Most reports take the output of ``sales_by_restaurant`` or ``sales_by_time``, so running several
reports scans the orders only once per aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    hour,
    lit,
    stddev_samp,
)

from dishlake.functions.expressions import present
from dishlake.functions.measures import (
    is_failed,
    is_rejected,
    mean,
    sum_money,
    null_to_zero,
    percent,
    safe_divide,
)
from dishlake.functions.times import truncate_to_day
from dishlake.reports.common import (
    RESTAURANT_DISPLAY_COLUMNS,
    RESTAURANT_SORT_COLUMNS,
    with_rank,
    select_platform_names,
    top_n,
)


def _order_aggregates() -> list[Column]:
    return [
        count("*").alias("order_count"),
        count("order_value").alias("valued_orders"),
        sum_money("order_value").alias("total_value"),
    ]


def _rollup_aggregates(*extra_count_cols: str) -> list[Column]:
    """Return expressions that roll pre-aggregated totals up to a coarser grain."""
    count_cols = ("order_count", "valued_orders", *extra_count_cols)
    sums = [null_to_zero(F.sum(name)).alias(name) for name in count_cols]
    return [*sums, sum_money("total_value").alias("total_value")]


def _avg_order_value() -> Column:
    return safe_divide("total_value", "valued_orders")


def revenue() -> Column:
    return null_to_zero("total_value")


def failure_rate() -> Column:
    return percent("failed_orders", "order_count", places=2)


def sales_by_restaurant(orders: DataFrame) -> DataFrame:
    """Aggregate orders by ``restaurant_id``. The optimizer prunes unused aggregates."""
    return orders.groupBy("restaurant_id").agg(
        *_order_aggregates(),
        count_if(is_failed()).alias("failed_orders"),
        count_if(is_rejected()).alias("rejected_orders"),
        mean("restaurant_wait_time_minutes").alias("avg_wait_time"),
        mean("prep_time_minutes").alias("avg_prep_time"),
        F.max("order_datetime").alias("last_order_at"),
    )


def sales_by_time(orders: DataFrame, *grain: str) -> DataFrame:
    """Aggregate by ``order_date``, ``order_hour``, both or neither. Null times get a null key."""
    keys = {
        "order_date": truncate_to_day("order_datetime"),
        "order_hour": hour("order_datetime"),
    }
    return orders.groupBy(*(keys[name].alias(name) for name in grain)).agg(
        *_order_aggregates()
    )


def daily_orders(time_sales: DataFrame, days: int = 10) -> DataFrame:
    """Return the order count, average value and revenue for the most recent days with orders."""
    daily_sales = (
        time_sales.filter(present("order_date"))
        .groupBy("order_date")
        .agg(*_rollup_aggregates())
    )
    return top_n(daily_sales, [desc("order_date")], days).select(
        "order_date",
        "place",
        "order_count",
        _avg_order_value().alias("avg_value"),
        "total_value",
    )


def hourly_orders(time_sales: DataFrame) -> DataFrame:
    """Return the order count and average value for each hour of the day with orders."""
    hourly_sales = (
        time_sales.filter(present("order_hour"))
        .groupBy("order_hour")
        .agg(*_rollup_aggregates())
    )
    return with_rank(hourly_sales, ["order_hour"]).select(
        "order_hour", "place", "order_count", _avg_order_value().alias("avg_value")
    )


def order_totals(time_sales: DataFrame) -> DataFrame:
    """Return the count, average and sum of all order values, excluding nulls."""
    return time_sales.agg(*_rollup_aggregates()).select(
        _avg_order_value().alias("avg_order_value"),
        col("valued_orders").alias("total_orders"),
        col("total_value").alias("total_revenue"),
    )


def _restaurant_performance(
    restaurant_sales: DataFrame, restaurant_dim: DataFrame
) -> DataFrame:
    return restaurant_sales.join(restaurant_dim, "restaurant_id").withColumns(
        {
            "total_revenue": revenue(),
            "avg_order_value": null_to_zero(_avg_order_value()),
            "failure_rate_percent": failure_rate(),
        }
    )


def top_restaurants(
    restaurant_sales: DataFrame, restaurant_dim: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the restaurants with the highest revenue."""
    sort_cols = [desc("total_revenue"), *RESTAURANT_SORT_COLUMNS]
    return top_n(
        _restaurant_performance(restaurant_sales, restaurant_dim), sort_cols, limit
    ).select(
        *RESTAURANT_DISPLAY_COLUMNS,
        "order_count",
        "total_revenue",
        "avg_order_value",
        "failure_rate_percent",
    )


def worst_restaurants(
    restaurant_sales: DataFrame,
    restaurant_dim: DataFrame,
    limit: int = 5,
    min_orders: int = 5,
) -> DataFrame:
    """Return the restaurants with the highest rounded failure rate, lower revenue first on ties."""
    eligible = restaurant_sales.filter(col("order_count") >= min_orders)
    sort_cols = [
        desc("failure_rate_percent"),
        "total_revenue",
        *RESTAURANT_SORT_COLUMNS,
    ]
    return top_n(
        _restaurant_performance(eligible, restaurant_dim), sort_cols, limit
    ).select(
        *RESTAURANT_DISPLAY_COLUMNS,
        "order_count",
        "total_revenue",
        "failure_rate_percent",
    )


def problem_restaurants(
    restaurant_sales: DataFrame,
    restaurant_dim: DataFrame,
    limit: int = 3,
    min_orders: int = 3,
    rejection_threshold: float = 0.2,
    high_wait_minutes: float = 15,
    long_prep_minutes: float = 20,
) -> DataFrame:
    """Rank restaurants by rejection rate and flag likely causes. Cancellations don't count."""
    flagged = restaurant_sales.withColumn(
        "share", safe_divide("rejected_orders", "order_count")
    ).filter((col("order_count") >= min_orders) & (col("share") > rejection_threshold))
    worst = top_n(
        flagged.join(restaurant_dim, "restaurant_id"),
        [desc("share"), *RESTAURANT_SORT_COLUMNS],
        limit,
    )
    return worst.select(
        *RESTAURANT_DISPLAY_COLUMNS,
        col("order_count").alias("total_orders"),
        col("rejected_orders").alias("failed_orders"),
        percent("rejected_orders", "order_count", places=1).alias("failure_percent"),
        "avg_wait_time",
        "avg_prep_time",
        (col("avg_wait_time") > high_wait_minutes).eqNullSafe(True).alias("high_wait"),
        (col("avg_prep_time") > long_prep_minutes).eqNullSafe(True).alias("long_prep"),
    )


def platform_stats(
    restaurant_sales: DataFrame, restaurants: DataFrame, platforms: DataFrame
) -> DataFrame:
    """Return the order count, revenue and failure rate for every platform.

    Orders are attributed to their restaurant's platform. ``distinct_restaurant_count`` is the
    number of restaurants. ``restaurant_count`` keeps the definition that existing consumers
    expect: the number of orders plus the number of restaurants with no orders.
    """
    count_exprs = {
        "restaurant_count": coalesce("order_count", lit(1)),
        "distinct_restaurant_count": lit(1),
    }
    restaurant_totals = restaurants.join(
        restaurant_sales, "restaurant_id", "left"
    ).withColumns(count_exprs)
    platform_sales = restaurant_totals.groupBy("platform_id").agg(
        *_rollup_aggregates("failed_orders", *count_exprs)
    )
    stats = select_platform_names(platforms).join(platform_sales, "platform_id", "left")
    stats = stats.fillna(0, ["order_count", *count_exprs]).withColumn(
        "total_revenue", revenue()
    )
    return with_rank(stats, [desc("total_revenue"), "platform"]).select(
        "platform",
        "place",
        *count_exprs,
        "order_count",
        null_to_zero(_avg_order_value()).alias("avg_order_value"),
        "total_revenue",
        failure_rate().alias("platform_failure_rate"),
    )


def order_outliers(
    orders: DataFrame, restaurant_dim: DataFrame, limit: int = 5, num_stddevs: float = 2
) -> DataFrame:
    """Return the largest orders over ``num_stddevs`` sample standard deviations above the mean."""
    # Round to 8 places so that floating-point error can't flag a value equal to the threshold.
    threshold = F.round(
        mean("order_value") + num_stddevs * stddev_samp("order_value"), 8
    )
    outliers = orders.filter(col("order_value") > orders.agg(threshold).scalar())
    top_outliers = top_n(
        outliers.join(restaurant_dim, "restaurant_id"),
        [desc("order_value"), "order_id"],
        limit,
    )
    return top_outliers.select(
        "order_id",
        *RESTAURANT_DISPLAY_COLUMNS[1:],
        "order_value",
        "order_datetime",
        "order_status",
    )
