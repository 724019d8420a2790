"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from dishlake.schema import FILE_LEDGER, JOBS, RATINGS
from dishlake.session import override_settings
from dishlake.sources.feeds import (
    PLATFORM1_ORDERS,
    PLATFORM1_RATINGS,
    PLATFORM2_ORDERS,
    PLATFORM3_ORDERS,
)
from dishlake.sources.warehouse import Warehouse
from dishlake.streaming import exports
from dishlake.streaming.reports import DAILY_ORDERS
from dishlake.streaming.reviews import join_orders_with_reviews
from tests.sequential.cells import parse_amount, parse_timestamp, trim
from tests.support import create_df, records


def test_small_batch_prunes_state_scan_and_rewrites_no_state_files(spark, tmp_path):
    report = DAILY_ORDERS
    warehouse = Warehouse(spark, str(tmp_path))

    def apply_batch(*orders: tuple[int, str, str]) -> None:
        common_fields = {"restaurant": "Wok", "order_date": "2025-04-01"}
        rows = [
            dict(common_fields, row_seq=n, order_ref=ref, order_value=value)
            for n, ref, value in orders
        ]
        with warehouse.change() as txn:
            report.apply(txn, create_df(spark, report.feed.table, rows))

    # A third of the rows share a placeholder ID.
    apply_batch(*((n, str(n) if n % 3 else "n/a", "1") for n in range(9_000)))
    multi_file_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with override_settings(spark, multi_file_conf), warehouse.change() as txn:
        txn.compact(report.versions)
        (stored_row,) = records(
            txn.read(report.versions).filter("platform_order_id = 'n/a'")
        )
        keys_df = create_df(spark, report.versions, [stored_row])
        lookup_df = report.stored_versions(txn, keys_df, [stored_row["bucket"]])
        assert [row.row_seq for row in lookup_df.collect()] == [8_997]
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert 0 < scan.metrics().apply("numOutputRows").value() < 1_000

    files_before = set(warehouse.read(report.versions).inputFiles())
    apply_batch((9_000, "n/a", "101"), (0, "1", "500"))
    assert files_before < set(warehouse.read(report.versions).inputFiles())
    totals_df = warehouse.read(report.report).select("order_count", "total_value")
    assert totals_df.collect() == [(6_001, 6_101)]


def test_placeholder_order_id_is_joined_only_within_time_window(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]
    common_fields = {"order_ref": "n/a", "rating_value": "4"}
    rows = [
        {
            **common_fields,
            "row_seq": n,
            "time_ordered": str(day),
            "rating_date": str(day),
        }
        for n, day in enumerate(days)
    ]
    input_dfs = (
        create_df(spark, feed.table, rows)
        for feed in (PLATFORM1_ORDERS, PLATFORM1_RATINGS)
    )
    joined_df = join_orders_with_reviews(*input_dfs).select("order_row", "rating_row")
    expected = [(n, m) for n in range(400) for m in range(n, min(n + 8, 400))]
    assert sorted(joined_df.collect()) == expected
    assert re.search(
        r"Join \[[^]]*period", joined_df._jdf.queryExecution().executedPlan().toString()
    )
