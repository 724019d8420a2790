"""Warehouse maintenance: merge duplicate restaurants created by loads, and compact fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, min_by, struct

from dishlake.concurrency import run_concurrently
from dishlake.frames import skew_safe_join
from dishlake.reports.restaurants import normalized_brand_name
from dishlake.schema import ORDERS, RATINGS, RESTAURANTS, Table, define_table
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Transaction, Warehouse

# Audit log of restaurants removed by a merge, with their survivor and reassigned row counts.
MERGED_RESTAURANTS = define_table(
    "merged_restaurants",
    restaurant_id="bigint",
    restaurant_name="string",
    survivor_id="bigint",
    moved_orders="bigint",
    moved_ratings="bigint",
)


def compact_facts(warehouse: Warehouse) -> None:
    """Compact the orders and ratings files, clustered by platform and time. Rows are unchanged."""
    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark, *(partial(txn.compact, t) for t in (ORDERS, RATINGS))
        )


def merge_restaurants(warehouse: Warehouse, max_existing_id: int | None = None) -> None:
    """Merge restaurants on the same platform whose names differ only in case or whitespace.

    The restaurant with the lowest id survives, and its duplicates' orders and ratings are
    reassigned to it. If it has no external id, it inherits the smallest one in the group. Ids above
    ``max_existing_id`` rank equally, with ties broken by the smallest name. The merge is idempotent.
    """
    with ScratchFolder(warehouse.spark, "merge") as scratch, warehouse.change() as txn:
        max_id = txn.highest_id(RESTAURANTS)
        duplicates = _with_survivor(
            txn.read(RESTAURANTS),
            max_id if max_existing_id is None else max_existing_id,
        )
        duplicates, count = scratch.keep_counted(duplicates, "members")
        if not count:
            return
        removed = duplicates.filter("restaurant_id != survivor_id")
        survivors = duplicates.filter("restaurant_id = survivor_id").withColumn(
            "external_id", coalesce("external_id", "smallest_external_id")
        )
        orders, ratings, _ = run_concurrently(
            warehouse.spark,
            partial(_reassign_facts, txn, ORDERS, removed, scratch),
            partial(_reassign_facts, txn, RATINGS, removed, scratch),
            partial(
                txn.replace_keys,
                RESTAURANTS,
                duplicates.select("restaurant_id"),
                survivors,
            ),
        )
        for reassigned, column in (
            (orders, "moved_orders"),
            (ratings, "moved_ratings"),
        ):
            counts = reassigned.groupBy("restaurant_id").agg(F.count("*").alias(column))
            removed = removed.join(counts, "restaurant_id", "left").fillna(0, column)
        txn.append(MERGED_RESTAURANTS, removed)


def _with_survivor(restaurants: DataFrame, max_existing_id: int) -> DataFrame:
    """Return the restaurants that share a platform and brand, with each group's ``survivor_id``."""
    id_rank = least("restaurant_id", lit(max_existing_id + 1))
    with_brand = restaurants.withColumn("brand", normalized_brand_name())
    groups = with_brand.groupBy("platform_id", "brand").agg(
        min_by("restaurant_id", struct(id_rank, "restaurant_name")).alias(
            "survivor_id"
        ),
        F.min("external_id").alias("smallest_external_id"),
        F.count("*").alias("members"),
    )
    return skew_safe_join(
        with_brand, groups.filter("members > 1"), ["platform_id", "brand"]
    )


def _reassign_facts(
    change: Transaction, table: Table, removed: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Reassign the removed restaurants' rows to their survivors, and return the pre-update rows."""
    id_mapping = removed.select("restaurant_id", "survivor_id")
    matched = change.locate(table).join(id_mapping, "restaurant_id")
    affected, count = scratch.keep_counted(matched, "moving")
    updated = affected.withColumn("restaurant_id", col("survivor_id"))
    change.upsert(table, updated, affected.select(table.id_column, "file"), count)
    return affected
