"""Tests for warehouse commits, merges, setup and feed loading."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from dishlake.functions.times import timestamp_ntz_literal
from dishlake.operators.audit import update_jobs
from dishlake.operators.integrity import find_violations
from dishlake.schema import (
    INTEGRATIONS,
    JOBS,
    ORDERS,
    PLATFORMS,
    RESTAURANTS,
    WAREHOUSE_TABLES,
)
from dishlake.sources.feeds import PLATFORM1_ORDERS, PLATFORM2_ORDERS, PLATFORM3_ORDERS
from dishlake.sources.tables import create_literal_df, read_table, table_path
from dishlake.sources.warehouse import Warehouse
from tests.support import assert_same_rows, create_df, records, write_tables


@pytest.mark.parametrize("is_adopted", [True, False])
def test_merge_rewrites_only_files_with_matching_keys(spark, tmp_path, is_adopted):
    jobs_df = create_df(spark, JOBS, [{"job_id": n} for n in range(40)]).repartition(4)
    jobs_df.write.parquet(table_path(tmp_path / "given 100%", JOBS))
    root = Warehouse.create(
        spark, str(tmp_path / "a b"), str(tmp_path / "given 100%")
    ).root
    warehouse = Warehouse(spark, root, small_file_bytes=0)
    if not is_adopted:
        with warehouse.change() as txn:
            txn.replace(JOBS, jobs_df)
    paths_before = dict(
        warehouse.read(JOBS).select("job_id", "_metadata.file_path").collect()
    )
    updates_df = create_df(spark, JOBS, [{"job_id": 5, "job_status": "completed"}])
    with warehouse.change() as txn:
        txn.replace_keys(JOBS, updates_df.select("job_id"), updates_df)
    stored_df = Warehouse.open(spark, root).read(JOBS)
    paths_after = stored_df.select("job_id", "_metadata.file_path").collect()
    assert (
        len(paths_after) == 40
        and stored_df.filter("job_status = 'completed'").count() == 1
    )
    assert all(
        (path == paths_before[job_id]) == (paths_before[job_id] != paths_before[5])
        for job_id, path in paths_after
    )


def test_update_jobs_preserves_omitted_fields(spark):
    job = {
        "job_status": "pending",
        "total_rows": 5,
        "error_rows": 2,
        "error_message": "kept",
    }
    jobs_df = create_df(
        spark, JOBS, [{**job, "job_id": job_id} for job_id in (1, 2, 3)]
    )
    updates_df = create_literal_df(
        spark,
        [(1, "completed", 0), (2, "pending", None)],
        "job_id bigint, job_status string, error_rows int",
    )
    now = datetime(2025, 1, 1)
    actual_df = update_jobs(jobs_df, updates_df, timestamp_ntz_literal(now)).select(
        "job_id", *job, "completed_at"
    )
    expected = [
        {
            **job,
            "job_id": 1,
            "job_status": "completed",
            "error_rows": 0,
            "completed_at": now,
        },
        *({**job, "job_id": job_id, "completed_at": None} for job_id in (2, 3)),
    ]
    assert_same_rows(actual_df, expected)


def test_integrity_check_finds_orphans_and_duplicate_keys_but_ignores_nulls(
    spark, tmp_path
):
    rating = {"platform_id": 1, "restaurant_id": 1, "rating_type": "overall"}
    input_dir = write_tables(
        tmp_path,
        platforms=[{"platform_id": 1, "platform_name": "P"}],
        restaurants=[
            {
                "restaurant_id": n,
                "platform_id": 1,
                "restaurant_name": str(n),
                "external_id": external_id,
            }
            for n, external_id in enumerate([None, None, "x", "x"])
        ],
        delivery_orders=[
            {
                "order_id": 7,
                "platform_id": 1,
                "platform_order_id": "a",
                "restaurant_id": 9,
            }
        ]
        * 2,
        ratings=[{**rating, "rating_id": 1}, {**rating, "rating_id": 2}],
        data_source_files=[
            {"source_file_id": 5, "integration_id": 3, "file_hash": "0", "job_id": None}
        ],
    )
    violations_df = find_violations(
        {table: read_table(spark, input_dir, table) for table in WAREHOUSE_TABLES}
    )
    assert sorted(violations_df.collect()) == [
        ("data_source_files", "integration_id", 5, 1),
        ("delivery_orders", "restaurant_id", 7, 2),
        ("delivery_orders", "unique_key", 7, 2),
        ("restaurants", "unique_external_id", 2, 1),
        ("restaurants", "unique_external_id", 3, 1),
    ]
