"""Shared report helpers for restaurant name lookups and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

# Tie-breakers appended to every restaurant ranking to make its order deterministic.
RESTAURANT_SORT_COLUMNS = ("platform", "restaurant_name", "restaurant_id")
RESTAURANT_DISPLAY_COLUMNS = ("restaurant_id", "place", "restaurant_name", "platform")


def select_platform_names(platforms: DataFrame) -> DataFrame:
    return platforms.select("platform_id", col("platform_name").alias("platform"))


def get_listed_restaurants(restaurants: DataFrame, platforms: DataFrame) -> DataFrame:
    """Return the id, name and ``platform`` of each restaurant whose platform exists."""
    listed_restaurants = restaurants.join(
        select_platform_names(platforms), "platform_id"
    )
    return listed_restaurants.select("restaurant_id", "restaurant_name", "platform")


def with_restaurant_name(facts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Replace ``restaurant_id`` with ``restaurant_name``, which is null for unmatched rows."""
    columns = [
        "restaurant_name" if name == "restaurant_id" else name for name in facts.columns
    ]
    restaurant_names = restaurants.select("restaurant_id", "restaurant_name")
    return facts.join(restaurant_names, "restaurant_id", "left").select(*columns)


def with_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based rank, ``place``. Sorts in one task, so use only on small inputs (e.g. hours)."""
    return df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top rows with their ``place``. Safe at any size: each task emits only its top N."""
    return with_rank(df.orderBy(*order_by).limit(limit), order_by)
