"""Run the full order and review analysis, and write each report as a table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from dishlake.concurrency import run_concurrently
from dishlake.frames import union_all
from dishlake.reports import sales
from dishlake.reports import ratings as on_ratings
from dishlake.reports.common import get_listed_restaurants
from dishlake.schema import ORDERS, PLATFORMS, RATINGS, RESTAURANTS
from dishlake.sources.filesystem import escape_glob
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Warehouse

# Maps each overview section to its (label column, primary metric column).
SECTIONS = {
    "daily_orders": ("order_date", "total_value"),
    "order_totals": (None, "total_revenue"),
    "top_restaurants": ("restaurant_name", "total_revenue"),
    "worst_restaurants": ("restaurant_name", "failure_rate_percent"),
    "platform_stats": ("platform", "total_revenue"),
    "order_outliers": ("restaurant_name", "order_value"),
    "hourly_orders": ("order_hour", "order_count"),
    "problem_restaurants": ("restaurant_name", "failed_orders"),
    "rating_stats": (None, "avg_rating"),
    "restaurant_ratings": ("restaurant_name", "avg_rating"),
    "rating_distribution": ("rating_range", "rating_count"),
    "platform_ratings": ("platform", "avg_rating"),
    "recent_reviews": ("restaurant_name", "rating_value"),
}


def run_analysis(warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
    """Write every report to a new table ``<output_dir>/<report>``, and return the written tables.

    The warehouse is not modified. Four aggregates are computed once and shared by the reports.
    """
    spark = warehouse.spark

    def write_report(name: str, report: DataFrame) -> DataFrame:
        report.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(report.schema).parquet(
            escape_glob(f"{output_dir}/{name}")
        )

    with ScratchFolder(spark, "analysis") as scratch:
        reports = _build_reports(warehouse, scratch)
        written_reports = run_concurrently(
            spark, *(partial(write_report, *item) for item in reports.items())
        )
    return dict(zip(reports, written_reports))


def build_overview(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports into one DataFrame of ``section``, ``place``, ``label`` and ``figure``."""
    return union_all(
        reports[section].select(
            lit(section).alias("section"),
            (col("place") if label_column else lit(1)).alias("place"),
            (col(label_column) if label_column else lit(None))
            .cast("string")
            .alias("label"),
            col(metric_column).cast("double").alias("figure"),
        )
        for section, (label_column, metric_column) in SECTIONS.items()
        if section in reports
    )


def _build_reports(
    warehouse: Warehouse, scratch: ScratchFolder
) -> dict[str, DataFrame]:
    orders, ratings, restaurants, platforms = map(
        warehouse.read, (ORDERS, RATINGS, RESTAURANTS, PLATFORMS)
    )
    listed_restaurants = get_listed_restaurants(restaurants, platforms)
    aggregates = (
        sales.sales_by_restaurant(orders),
        sales.sales_by_time(orders, "order_date", "order_hour"),
        on_ratings.ratings_by_restaurant(ratings),
        on_ratings.ratings_by_value(ratings),
    )
    sales_by_restaurant, sales_by_time, ratings_by_restaurant, ratings_by_value = (
        run_concurrently(
            warehouse.spark, *(partial(scratch.keep, df, "totals") for df in aggregates)
        )
    )
    return {
        "daily_orders": sales.daily_orders(sales_by_time),
        "order_totals": sales.order_totals(sales_by_time),
        "top_restaurants": sales.top_restaurants(
            sales_by_restaurant, listed_restaurants
        ),
        "worst_restaurants": sales.worst_restaurants(
            sales_by_restaurant, listed_restaurants
        ),
        "platform_stats": sales.platform_stats(
            sales_by_restaurant, restaurants, platforms
        ),
        "order_outliers": sales.order_outliers(orders, listed_restaurants),
        "hourly_orders": sales.hourly_orders(sales_by_time),
        "problem_restaurants": sales.problem_restaurants(
            sales_by_restaurant, listed_restaurants
        ),
        "rating_stats": on_ratings.rating_stats(ratings_by_value),
        "restaurant_ratings": on_ratings.restaurant_ratings(
            ratings_by_restaurant, listed_restaurants
        ),
        "rated_extremes": on_ratings.rated_extremes(
            ratings_by_restaurant, listed_restaurants
        ),
        "rating_distribution": on_ratings.rating_distribution(ratings_by_value),
        "platform_ratings": on_ratings.platform_ratings(
            ratings_by_restaurant, listed_restaurants
        ),
        "recent_reviews": on_ratings.recent_reviews(
            ratings, ratings_by_restaurant, listed_restaurants
        ),
    }
