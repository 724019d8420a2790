"""Queries that find restaurant names likely to refer to the same restaurant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dishlake.frames import union_all
from dishlake.functions.text import clean_text
from dishlake.operators.aliases import group_aliases
from dishlake.operators.respellings import find_near_duplicate_names
from dishlake.operators.typed_names import RESTAURANT_MENTIONS, fuzzy_match_names
from dishlake.reports.common import select_platform_names
from dishlake.schema import PLATFORMS, RESTAURANTS
from dishlake.sources.feeds import FEEDS, PLATFORM1_ORDERS, PLATFORM1_RATINGS
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table, read_tables


def restaurant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group platform 1's existing and incoming names, linked transitively by shared external ids."""
    restaurants, platforms = read_tables(spark, data_dir, RESTAURANTS, PLATFORMS)
    platform = platforms.filter(
        col("platform_name") == PLATFORM1_ORDERS.definition.platform
    )
    existing_restaurants = restaurants.join(platform, "platform_id", "left_semi")
    sources = [
        existing_restaurants.withColumnRenamed("restaurant_name", "restaurant"),
        *read_tables(spark, data_dir, PLATFORM1_ORDERS.table, PLATFORM1_RATINGS.table),
    ]
    name_id_pairs = union_all(
        df.select("restaurant", "external_id") for df in sources
    ).select(
        clean_text("restaurant").alias("restaurant_name"),
        clean_text("external_id").alias("external_id"),
    )
    return group_aliases(name_id_pairs, ScratchFolder(spark, "alias-groups"))


def restaurant_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new feed names that are near-duplicates of an existing name on the same platform."""
    restaurants, platforms = read_tables(spark, data_dir, RESTAURANTS, PLATFORMS)
    feed_names = union_all(
        read_table(spark, data_dir, feed.table).select(
            lit(feed.platform_id(platforms)).cast("bigint").alias("platform_id"),
            col("restaurant").alias("restaurant_name"),
        )
        for feed in FEEDS
    )
    return select_platform_names(platforms).join(
        find_near_duplicate_names(feed_names, restaurants), "platform_id"
    )


def restaurant_mention_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each manually entered name to the most likely existing restaurant, if any."""
    mentions, restaurants = read_tables(
        spark, data_dir, RESTAURANT_MENTIONS, RESTAURANTS
    )
    return fuzzy_match_names(mentions, restaurants, ScratchFolder(spark, "typed-names"))
