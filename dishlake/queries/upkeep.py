"""Maintenance jobs on a warehouse working copy: order history, restaurant merges and compaction."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date

from dishlake.frames import union_all
from dishlake.functions.measures import sum_money, null_to_zero
from dishlake.functions.times import truncate_to_day
from dishlake.plans import history, upkeep
from dishlake.queries.ingest import ingest_archived_exports
from dishlake.queries.inputs import WorkingCopy, read_loadable_lines, existing_row_id
from dishlake.reports.restaurants import with_activity_totals
from dishlake.schema import ORDERS, RATINGS, RESTAURANTS
from dishlake.sources.archive import EXPORT_ARCHIVE
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import highest_id, read_table
from dishlake.sources.warehouse import Warehouse

_NUM_APPENDS = 3
_TIME_AND_VALUE_COLUMNS = {
    ORDERS: ("order_datetime", "order_value"),
    RATINGS: ("rating_date", "rating_value"),
}


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's history: the existing version plus one per export line that changes it."""
    working_copy = WorkingCopy.of(spark, data_dir)
    table = history.ORDER_VERSIONS
    history.initialize_history(working_copy.warehouse)
    received_times = working_copy.given(EXPORT_ARCHIVE).selectExpr(
        "file_id", "received_at AS valid_from"
    )
    with ScratchFolder(
        spark, "versions"
    ) as scratch, working_copy.warehouse.change() as txn:
        lines, platform_ids = read_loadable_lines(data_dir, "orders", table, scratch)
        history.record_versions(
            txn, lines.join(received_times, "file_id"), platform_ids, scratch
        )
    return working_copy.warehouse.read(table)


def restaurant_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, deduplicate restaurants by normalized name and return the survivors."""
    working_copy, _ = ingest_archived_exports(spark, data_dir)
    existing_restaurants = working_copy.given(RESTAURANTS)
    upkeep.merge_restaurants(
        working_copy.warehouse, highest_id(existing_restaurants, RESTAURANTS)
    )
    moved_count_cols = ("moved_orders", "moved_ratings")
    merge_stats = (
        working_copy.warehouse.read(upkeep.MERGED_RESTAURANTS)
        .groupBy(col("survivor_id").alias("restaurant_id"))
        .agg(
            count("*").alias("removed_restaurants"),
            *(F.sum(name).alias(name) for name in moved_count_cols),
        )
    )
    survivors = with_activity_totals(
        *map(working_copy.warehouse.read, (RESTAURANTS, ORDERS, RATINGS))
    )
    return survivors.join(merge_stats, "restaurant_id", "left").select(
        "platform_id",
        "restaurant_name",
        "external_id",
        existing_row_id(existing_restaurants, RESTAURANTS),
        null_to_zero("removed_restaurants").alias("removed_restaurants"),
        "order_count",
        col("review_count").alias("rating_count"),
        *(null_to_zero(name).alias(name) for name in moved_count_cols),
    )


def warehouse_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse in several appends, compact it and return totals by platform and day."""
    warehouse = Warehouse.create(
        spark, ScratchFolder(spark, "compact").new_path("warehouse")
    )
    for table in _TIME_AND_VALUE_COLUMNS:
        for batch in _split_by_created_date(read_table(spark, data_dir, table)):
            with warehouse.change() as txn:
                txn.append(table, batch)
    upkeep.compact_facts(warehouse)
    return union_all(
        warehouse.read(table)
        .withColumns(
            {"table_name": lit(table.name), "fact_date": truncate_to_day(time_col)}
        )
        .groupBy("table_name", "platform_id", "fact_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("restaurant_id").alias("restaurant_count"),
            F.min(table.id_column).alias("first_id"),
            F.max(table.id_column).alias("last_id"),
            sum_money(value_col).alias("value_sum"),
        )
        for table, (time_col, value_col) in _TIME_AND_VALUE_COLUMNS.items()
    )


def _split_by_created_date(df: DataFrame) -> list[DataFrame]:
    """Split rows into batches at creation date quantiles, with null dates in the last batch."""
    day = unix_date(truncate_to_day("created_at"))
    probabilities = [i / _NUM_APPENDS for i in range(1, _NUM_APPENDS)]
    quantiles = df.select(day.alias("day")).approxQuantile("day", probabilities, 0.01)
    bounds = pairwise([float("-inf"), *sorted(set(quantiles)), float("inf")])
    dated_batches = [df.filter((day > low) & (day <= high)) for low, high in bounds]
    return [*dated_batches, df.filter(day.isNull())]
