"""Tests for report edge cases, approximate reports and reports with no SQL equivalent."""

from __future__ import annotations
from datetime import datetime
from decimal import Decimal

import pytest
from dishlake.queries import reports
from dishlake.queries.sql import statement
from dishlake.schema import ORDERS, RATINGS, RESTAURANTS
from dishlake.sources.feeds import ORDER_FEEDS
from tests.sequential.cells import trim
from tests.support import records, write_tables

ONE_RESTAURANT = {
    "platforms": [{"platform_id": 1, "platform_name": "P"}],
    "restaurants": [{"restaurant_id": 1, "restaurant_name": "R", "platform_id": 1}],
}


@pytest.mark.parametrize(
    ("values", "outliers"),
    [("0.10 " * 30, 0), ("9", 0), ("0 0 0 0 0.10 0.50", 0), ("0 0 0 0 0.10 0.51", 1)],
    ids=["all equal", "one value", "exactly on the bar", "just above it"],
)
def test_outliers_are_strictly_above_threshold(spark, tmp_path, values, outliers):
    orders = [
        {"order_id": order_id, "restaurant_id": 1, "order_value": Decimal(value)}
        for order_id, value in enumerate(values.split())
    ]
    input_dir = write_tables(tmp_path, delivery_orders=orders, **ONE_RESTAURANT)
    assert reports.order_outliers(spark, input_dir).count() == outliers


def test_recent_reviews_can_all_belong_to_one_restaurant(spark, tmp_path):
    ratings = [
        {
            "rating_id": day,
            "restaurant_id": 1 if day < 10 else day,
            "rating_date": datetime(2025, 1, day),
        }
        for day in range(1, 20)
    ]
    input_dir = write_tables(tmp_path, ratings=ratings, **ONE_RESTAURANT)
    recent_reviews = records(reports.recent_reviews(spark, input_dir))
    assert [row["rating_id"] for row in recent_reviews] == [9, 8, 7, 6, 5]


def write_restaurant_tables(
    output_dir, table: str, id_column: str, facts: dict[str, list[dict]]
) -> str:
    """Write one restaurant per key of `facts`, with its orders or ratings, and return the directory."""
    restaurants = [
        {"restaurant_id": n, "restaurant_name": name, "platform_id": 1}
        for n, name in enumerate(facts)
    ]
    rows = [
        {**row, "restaurant_id": n}
        for n, fact_rows in enumerate(facts.values())
        for row in fact_rows
    ]
    fact_table = {table: [{**row, id_column: n} for n, row in enumerate(rows)]}
    return write_tables(
        output_dir, **ONE_RESTAURANT | {"restaurants": restaurants}, **fact_table
    )


def collect_ranked_rows(report_df, *columns: str) -> list[str]:
    return [
        " ".join(map(str, row))
        for row in report_df.orderBy("place").select(*columns).collect()
    ]


def test_order_ranking_thresholds_and_tie_breaking(spark, tmp_path):
    def make_orders(
        total: int, failed: int, value: int, failure_status: str = "REJECTED"
    ) -> list[dict]:
        statuses = [failure_status] * failed + ["COMPLETED"] * (total - failed)
        return [
            {"order_status": status, "order_value": Decimal(value)}
            for status in statuses
        ]

    facts = {
        "Two": make_orders(2, 2, 25),
        "Four": make_orders(4, 1, 10),
        "b-fifth": make_orders(5, 1, 10),
        "Z-fifth": make_orders(5, 1, 10),
        "Cheap-fifth": make_orders(10, 2, 1),
        "Cancelled": make_orders(6, 4, 1, "CANCELLED_CUSTOMER"),
    }
    input_dir = write_restaurant_tables(tmp_path, "delivery_orders", "order_id", facts)
    assert collect_ranked_rows(
        reports.top_restaurants(spark, input_dir), "restaurant_name"
    ) == ("Two Z-fifth b-fifth Four Cheap-fifth Cancelled".split())
    worst_df = reports.worst_restaurants(spark, input_dir)
    assert collect_ranked_rows(worst_df, "restaurant_name", "failure_rate_percent") == [
        "Cancelled 66.67",
        "Cheap-fifth 20.00",
        "Z-fifth 20.00",
        "b-fifth 20.00",
    ]
    problems_df = reports.problem_restaurants(spark, input_dir)
    assert collect_ranked_rows(problems_df, "restaurant_name", "failure_percent") == [
        "Four 25.0"
    ]


def test_rating_report_thresholds_and_tie_breaking(spark, tmp_path):
    def make_reviews(scores: str, **extra_fields) -> list[dict]:
        return [
            {"rating_value": Decimal(score), **extra_fields} for score in scores.split()
        ]

    rating_date = datetime(2025, 1, 1)
    facts = {
        "Two": [
            *make_reviews("4.50", review_comment="🍜" * 80, rating_date=rating_date),
            *make_reviews("4.49", review_comment="🍜" * 81, rating_date=rating_date),
        ],
        "A-three": make_reviews("1.99 2 2.01"),
        "Z-four": make_reviews("2 2 2 2"),
    }
    input_dir = write_restaurant_tables(tmp_path, "ratings", "rating_id", facts)
    top_rated_df = reports.restaurant_ratings(spark, input_dir)
    assert collect_ranked_rows(top_rated_df, "restaurant_name", "avg_rating") == [
        "Z-four 2.0",
        "A-three 2.0",
    ]
    assert collect_ranked_rows(
        reports.rating_distribution(spark, input_dir), "rating_range", "share_percent"
    ) == [
        "4.5-5.0 11.1",
        "4.0-4.4 11.1",
        "2.0-2.4 66.7",
        "Below 2.0 11.1",
    ]
    recent_comments = collect_ranked_rows(
        reports.recent_reviews(spark, input_dir), "review_comment"
    )
    assert recent_comments == ["🍜" * 80, "🍜" * 80 + "..."]
