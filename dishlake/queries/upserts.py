"""Warehouse setup and single-table upserts. Each job writes its result and reads it back."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, substring_index

from dishlake.frames import prevent_filter_pushdown, repartition_if_small
from dishlake.functions.measures import null_to_zero
from dishlake.functions.text import clean_text
from dishlake.operators.identity.resolver import RestaurantResolver
from dishlake.operators.identity.slices import INSERTED
from dishlake.operators.numbering import materialize_with_seq
from dishlake.plans import setup
from dishlake.plans.store import write_orders, write_ratings, write_restaurants
from dishlake.queries import inputs
from dishlake.queries.inputs import WorkingCopy, existing_row_id
from dishlake.reports.operations import mapping_entries
from dishlake.schema import (
    INTEGRATIONS,
    MAX_LENGTH,
    ORDERS,
    PLATFORMS,
    RATINGS,
    RESTAURANTS,
    Table,
)
from dishlake.sources import feeds
from dishlake.sources.archive import EXPORT_ARCHIVE
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table

log = logging.getLogger(__name__)


def setup_and_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, seed the built-in integrations and return their header mappings.

    If ``data_dir`` has an integration with the same name, its mapping is reused.
    """
    definitions = setup.builtins_as_registered(
        read_table(spark, data_dir, INTEGRATIONS)
    )
    root = ScratchFolder(spark, "setup").new_path("warehouse")
    warehouse = setup.set_up(spark, root, definitions=definitions)
    return mapping_entries(warehouse.read(INTEGRATIONS), warehouse.read(PLATFORMS))


def platform_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a platform for each export, named after the first segment of its file path."""
    working_copy = WorkingCopy.of(spark, data_dir)
    platform_name = substring_index("file_path", "/", 1).alias("platform_name")
    export_platforms = working_copy.given(EXPORT_ARCHIVE).select(
        "file_id", platform_name
    )
    export_platforms, _ = materialize_with_seq(
        export_platforms, "file_id", working_copy.scratch
    )
    candidates = setup.register_platforms(working_copy.warehouse, export_platforms)
    _, rejected_count = working_copy.scratch.keep_counted(
        candidates.filter(~col("is_accepted")), "rejected-names"
    )
    log.info("%d names cannot be a platform's", rejected_count)
    return (
        working_copy.warehouse.read(PLATFORMS)
        .join(candidates.filter("is_accepted"), "platform_name", "left")
        .select(
            "platform_name",
            "platform_id",
            existing_row_id(working_copy.given(PLATFORMS), PLATFORMS),
            null_to_zero("times_seen").alias("times_seen"),
        )
    )


def restaurant_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each platform 1 order row to a restaurant; return the action taken and final name."""
    working_copy = WorkingCopy.of(spark, data_dir)
    feed = feeds.PLATFORM1_ORDERS
    cleaned_df = repartition_if_small(working_copy.given(feed.table), "row_seq").select(
        "row_seq",
        lit(feed.platform_id(working_copy.given(PLATFORMS)))
        .cast("bigint")
        .alias("platform_id"),
        clean_text("restaurant").alias("restaurant_name"),
        clean_text("external_id").alias("external_id"),
    )
    valid_df = prevent_filter_pushdown(cleaned_df).filter(
        (length("restaurant_name") <= MAX_LENGTH["restaurant_name"])
        & (null_to_zero(length("external_id")) <= MAX_LENGTH["restaurant_external_id"])
    )
    sequenced_df, _ = materialize_with_seq(valid_df, "row_seq", working_copy.scratch)
    existing_restaurants = working_copy.given(RESTAURANTS)
    resolution = RestaurantResolver(existing_restaurants, working_copy.scratch).resolve(
        sequenced_df.drop("row_seq")
    )
    with working_copy.warehouse.change() as txn:
        write_restaurants(txn, resolution)

    resolved_df = resolution.assignments.join(
        sequenced_df.select("seq", "row_seq"), "seq"
    )
    inserted_df = resolved_df.filter(col("action") == INSERTED).select(
        "restaurant_id", col("row_seq").alias("created_by_row")
    )
    final_restaurants = working_copy.warehouse.read(RESTAURANTS).join(
        inserted_df, "restaurant_id", "left"
    )
    return resolved_df.join(
        working_copy.scratch.keep(final_restaurants, "final"), "restaurant_id", "left"
    ).select(
        "row_seq",
        "action",
        existing_row_id(existing_restaurants, RESTAURANTS),
        "created_by_row",
        col("restaurant_name").alias("final_name"),
        col("external_id").alias("final_external_id"),
    )


def _merged_by_name(
    working_copy: WorkingCopy, table: Table, target: str, write_fn: Callable
) -> DataFrame:
    """Upsert the loadable export lines into a fact table without resolving their restaurants.

    Upserted rows store a restaurant name instead of an id. For all other rows, the name is looked
    up when the table is read back.
    """
    table_with_name = replace(table, types={**table.types, "restaurant_name": "string"})
    with ScratchFolder(
        working_copy.scratch.spark, "upsert"
    ) as scratch, working_copy.warehouse.change() as txn:
        lines, platform_ids = inputs.read_loadable_lines(
            working_copy.data_dir, target, table_with_name, scratch
        )
        incoming_df = lines.withColumn("restaurant_id", lit(None).cast("bigint"))
        write_fn(txn, incoming_df, platform_ids, scratch, table_with_name)
    existing_names = working_copy.given(RESTAURANTS).selectExpr(
        "restaurant_id", "restaurant_name AS stored"
    )
    merged_df = working_copy.warehouse.read(table_with_name).join(
        existing_names, "restaurant_id", "left"
    )
    return merged_df.withColumn(
        "restaurant_name", coalesce("restaurant_name", "stored")
    )


def order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every loadable export line (last write wins) and return all orders."""
    working_copy = WorkingCopy.of(spark, data_dir)
    merged_df = _merged_by_name(working_copy, ORDERS, "orders", write_orders)
    return inputs.select_order_output(merged_df, working_copy.given(ORDERS))


def rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every loadable export line, updating score and comment, and return all ratings."""
    working_copy = WorkingCopy.of(spark, data_dir)
    merged_df = _merged_by_name(working_copy, RATINGS, "ratings", write_ratings)
    return inputs.select_rating_output(merged_df, working_copy.given(RATINGS))
