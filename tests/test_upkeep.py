"""Tests for order history (SCD Type 2), restaurant deduplication and compaction."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from dishlake.plans.history import ORDER_VERSIONS, record_versions
from dishlake.plans.upkeep import MERGED_RESTAURANTS, compact_facts, merge_restaurants
from dishlake.queries.inputs import WorkingCopy
from dishlake.schema import ORDER_VALUE_TYPES, ORDERS, RATINGS, RESTAURANTS
from dishlake.session import override_settings
from tests.support import assert_same_rows, records, write_tables


def build_row_versions(rows: list[dict]) -> list[dict]:
    histories = defaultdict(list)
    for row in rows:
        history = histories[row["platform_id"], row["platform_order_id"]]
        row = dict.fromkeys(ORDER_VERSIONS.columns) | row
        if not history or any(
            row[col] != history[-1][col]
            for col in ("restaurant_name", *ORDER_VALUE_TYPES)
        ):
            for previous_version in history[-1:]:
                previous_version.update(valid_to=row["valid_from"], is_current=False)
            history.append(row | {"version_no": len(history) + 1, "is_current": True})
    return [version for history in histories.values() for version in history]


def test_merge_restaurants_reassigns_facts_and_is_idempotent(spark, tmp_path):
    restaurants = [
        (1, "wok  hut", 1, None),
        (2, "Wok Hut", 1, "b"),
        (3, "WOK HUT", 1, "a"),
    ]
    restaurants += [(4, "Wok Hut", 2, None), (5, "Wók Hut", 1, None)]
    id_columns = ("order_id", "rating_id", "restaurant_id")
    facts = [{"platform_id": 1, **dict.fromkeys(id_columns, n)} for n in range(6)]
    input_dir = write_tables(
        tmp_path,
        restaurants=[dict(zip(RESTAURANTS.columns, values)) for values in restaurants],
        delivery_orders=facts,
        ratings=facts[3:],
    )
    warehouse = WorkingCopy.of(spark, input_dir).warehouse
    for _ in range(2):
        merge_restaurants(warehouse)
        remaining_restaurants = warehouse.read(RESTAURANTS).drop("created_at").collect()
        assert sorted(remaining_restaurants) == [
            (1, "wok  hut", 1, "a"),
            *restaurants[3:],
        ]
        order_rows = (
            warehouse.read(ORDERS).orderBy("order_id").select("restaurant_id").collect()
        )
        assert [restaurant_id for (restaurant_id,) in order_rows] == [0, 1, 1, 1, 4, 5]
        assert (
            warehouse.read(RATINGS).filter("restaurant_id = 1").first().rating_id == 3
        )
        merge_log = warehouse.read(MERGED_RESTAURANTS).collect()
        assert sorted(merge_log) == [(2, "Wok Hut", 1, 1, 0), (3, "WOK HUT", 1, 1, 1)]


def test_compacted_files_have_one_platform_and_non_overlapping_time_ranges(
    spark, data_dir
):
    working_copy = WorkingCopy.of(spark, data_dir)
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        compact_facts(working_copy.warehouse)
    orders_df = working_copy.warehouse.read(ORDERS)
    assert_same_rows(orders_df, records(working_copy.given(ORDERS)))
    sort_key = when(
        F.col("order_datetime").isNotNull(), struct("platform_id", "order_datetime")
    )
    file_stats = (
        orders_df.groupBy("_metadata.file_path")
        .agg(F.min(sort_key), F.max(sort_key))
        .collect()
    )
    key_ranges = sorted(stats[1:] for stats in file_stats if stats[1])
    assert len(key_ranges) > orders_df.select("platform_id").distinct().count()
    assert all(min_key[0] == max_key[0] for min_key, max_key in key_ranges)
    assert all(earlier[1] <= later[0] for earlier, later in pairwise(key_ranges))
