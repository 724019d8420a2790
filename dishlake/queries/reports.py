"""Reporting queries over the warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dishlake.plans import analysis
from dishlake.plans.adhoc import run_sql
from dishlake.queries.inputs import WorkingCopy, read_listed_restaurants
from dishlake.reports import cube, estimates, operations, ratings, restaurants, sales
from dishlake.schema import (
    FILE_LEDGER,
    INTEGRATIONS,
    JOBS,
    ORDERS,
    PLATFORMS,
    RATINGS,
    RESTAURANTS,
)
from dishlake.sources.feeds import ORDER_FEEDS
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table, read_tables
from dishlake.sources.warehouse import Warehouse

MONTHLY_ORDERS_STATEMENT = """
    SELECT trunc(CAST(o.order_datetime AS DATE), 'month') AS order_month,
           o.order_status,
           count(*) AS order_count,
           CAST(sum(o.order_value) AS DECIMAL(20, 2)) AS total_value
    FROM delivery_orders o
    JOIN restaurants r ON r.restaurant_id = o.restaurant_id
    JOIN platforms p ON p.platform_id = r.platform_id
    WHERE p.platform_name = :platform
      AND o.order_datetime >= :since
      AND NOT contains(r.restaurant_name, :excluded)
    GROUP BY ALL
"""


def _read_sales_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_restaurant(read_table(spark, data_dir, ORDERS))


def _read_sales_by_time(spark: SparkSession, data_dir: str, *grain: str) -> DataFrame:
    return sales.sales_by_time(read_table(spark, data_dir, ORDERS), *grain)


def _read_ratings_by_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.ratings_by_restaurant(read_table(spark, data_dir, RATINGS))


def _read_ratings_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.ratings_by_value(read_table(spark, data_dir, RATINGS))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, mean value and revenue for the latest ten days with orders."""
    return sales.daily_orders(_read_sales_by_time(spark, data_dir, "order_date"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and sum of all order values."""
    return sales.order_totals(_read_sales_by_time(spark, data_dir))


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and mean value by hour of day."""
    return sales.hourly_orders(_read_sales_by_time(spark, data_dir, "order_hour"))


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten restaurants by revenue, with their failure rates."""
    return sales.top_restaurants(
        _read_sales_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def worst_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five restaurants by failure rate, among those with at least five orders."""
    return sales.worst_restaurants(
        _read_sales_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def problem_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three restaurants by rejections, flagging long waits and slow preparation."""
    return sales.problem_restaurants(
        _read_sales_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def platform_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant count, order count, revenue and failure rate for every platform."""
    dimensions = read_tables(spark, data_dir, RESTAURANTS, PLATFORMS)
    return sales.platform_stats(_read_sales_by_restaurant(spark, data_dir), *dimensions)


def order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest orders more than two standard deviations above the mean."""
    return sales.order_outliers(
        read_table(spark, data_dir, ORDERS), read_listed_restaurants(spark, data_dir)
    )


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and range of all ratings, and the percentages of high and low ones."""
    return ratings.rating_stats(_read_ratings_by_value(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of the ratings in seven bands."""
    return ratings.rating_distribution(_read_ratings_by_value(spark, data_dir))


def restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-rated restaurants among those with at least three reviews."""
    return ratings.restaurant_ratings(
        _read_ratings_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def rated_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by rating; return the top three, bottom three of the top 20, and bottom three."""
    return ratings.rated_extremes(
        _read_ratings_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def platform_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review count and mean rating per platform, ranked by descending mean rating."""
    return ratings.platform_ratings(
        _read_ratings_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent reviews, with long comments truncated."""
    reviews = read_table(spark, data_dir, RATINGS)
    return ratings.recent_reviews(
        reviews,
        _read_ratings_by_restaurant(spark, data_dir),
        read_listed_restaurants(spark, data_dir),
    )


def ratings_by_order_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and delivery times by order outcome, including unmatched reviews."""
    return ratings.ratings_by_order_outcome(
        *read_tables(spark, data_dir, RATINGS, ORDERS)
    )


def analyse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full order and review analysis and return the key metric of each report row."""
    working_copy = WorkingCopy.of(spark, data_dir)
    return analysis.build_overview(
        analysis.run_analysis(
            working_copy.warehouse, working_copy.scratch.new_path("reports")
        )
    )


def fact_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every order and rating with its restaurant and platform names."""
    facts = read_tables(spark, data_dir, ORDERS, RATINGS)
    return restaurants.enrich_facts(*facts, read_listed_restaurants(spark, data_dir))


def platform_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and rating coverage of platforms and restaurants, including those with none."""
    tables = read_tables(spark, data_dir, PLATFORMS, RESTAURANTS, ORDERS, RATINGS)
    return restaurants.platform_coverage(*tables)


def active_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants that have at least one order."""
    return restaurants.active_restaurants(
        *read_tables(spark, data_dir, RESTAURANTS, ORDERS)
    )


def restaurant_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, failures, wait times, ratings and revenue rank for every restaurant."""
    facts = read_tables(spark, data_dir, ORDERS, RATINGS)
    scratch = ScratchFolder(spark, "scorecard")
    return restaurants.restaurant_scorecard(
        read_listed_restaurants(spark, data_dir), *facts, scratch
    )


def restaurant_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly orders, failures and revenue per restaurant, compared month over month."""
    return restaurants.monthly_trend(read_table(spark, data_dir, ORDERS))


def brand_across_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's sales and ratings across the platforms it is listed on."""
    tables = read_tables(spark, data_dir, RESTAURANTS, ORDERS, RATINGS)
    return restaurants.brands_across_platforms(*tables)


def integration_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active integrations with their platforms."""
    return operations.integration_list(
        *read_tables(spark, data_dir, INTEGRATIONS, PLATFORMS)
    )


def recent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most recent ingestion jobs."""
    return operations.recent_jobs(read_table(spark, data_dir, JOBS))


def ingestion_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed, failed, stalled and retry-pending loads per integration."""
    tables = read_tables(spark, data_dir, INTEGRATIONS, JOBS, FILE_LEDGER)
    return operations.ingestion_health(*tables)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube of sales, discounts and basket sizes per currency."""
    warehouse = Warehouse(spark, ScratchFolder(spark, "cube").new_path("warehouse"))
    with warehouse.change() as txn:
        txn.replace(
            cube.SALES_CUBE, cube.build_sales_cube(read_table(spark, data_dir, ORDERS))
        )
    return warehouse.read(cube.SALES_CUBE)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized ad hoc query for one platform's orders by month and status."""
    tables = {
        t.name: read_table(spark, data_dir, t) for t in (ORDERS, RESTAURANTS, PLATFORMS)
    }
    params = {
        "platform": "DeliveryPlatform1",
        "since": datetime(2024, 7, 1),
        "excluded": "Miller's",
    }
    return run_sql(spark, tables, MONTHLY_ORDERS_STATEMENT, params)


def approx_order_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of order value and delivery time per platform."""
    return estimates.estimate_order_percentiles(read_table(spark, data_dir, ORDERS))


def approx_active_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active restaurants by platform and month, with totals."""
    return estimates.estimate_active_restaurants(read_table(spark, data_dir, ORDERS))


def approx_busy_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurants that account for at least 1% of an incoming order feed."""
    feeds = {feed.name: read_table(spark, data_dir, feed.table) for feed in ORDER_FEEDS}
    return estimates.find_frequent_restaurants(feeds)
