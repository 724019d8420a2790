"""Test that each model beats a naive baseline on holdout data and handles edge cases."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from dishlake.models.reviews import ReviewModel
from dishlake.queries import models
from dishlake.schema import FAILED_STATUSES, ORDERS, RATINGS
from dishlake.sources.tables import read_table, table_path
from tests.support import create_df, records, write_tables

FEATURE_COLUMNS = ["avg_value", "lunch_share", "night_share", "failed_share"]


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(np.asarray(errors, float))))


@pytest.fixture(scope="module")
def orders(data_dir) -> pd.DataFrame:
    orders_pdf = pd.read_parquet(table_path(data_dir, ORDERS))
    return orders_pdf.assign(
        failed=orders_pdf.order_status.isin(FAILED_STATUSES).astype(float)
    )


@pytest.fixture(scope="module")
def earlier(orders) -> pd.DataFrame:
    return orders[orders.order_datetime < models.HOLDOUT_START]


def test_failure_model_beats_platform_rate_baseline(spark, data_dir, orders, earlier):
    scored_pdf = models.order_failure_model(spark, data_dir).toPandas().merge(orders)
    assert len(scored_pdf) == (orders.order_datetime >= models.HOLDOUT_START).sum()
    assert (scored_pdf.is_failed == scored_pdf.failed).all()
    baseline = scored_pdf.platform_id.map(earlier.groupby("platform_id").failed.mean())
    rmse = root_mean_square(scored_pdf.failure_probability - scored_pdf.failed)
    assert rmse**2 <= 0.98 * root_mean_square(baseline - scored_pdf.failed) ** 2


def test_delivery_time_model_beats_platform_median_baseline(
    spark, data_dir, orders, earlier
):
    scored_pdf = models.delivery_time_model(spark, data_dir).toPandas().merge(orders)
    baseline = scored_pdf.platform_id.map(
        earlier.groupby("platform_id").total_delivery_time_minutes.median()
    )
    mae = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().mean()
    assert mae <= 0.9 * (baseline - scored_pdf.actual_minutes).abs().mean()


def test_review_model_beats_mean_baseline(spark, data_dir):
    ratings_pdf = pd.read_parquet(table_path(data_dir, RATINGS)).dropna(
        subset="review_comment"
    )
    baseline = (
        ratings_pdf[ratings_pdf.rating_date < models.HOLDOUT_START]
        .rating_value.astype(float)
        .mean()
    )
    scored_pdf = models.review_score_model(spark, data_dir).toPandas()
    actual = scored_pdf.rating_value.astype(float)
    rmse = root_mean_square(scored_pdf.predicted_rating - actual)
    assert rmse <= 0.85 * root_mean_square(baseline - actual)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, orders):
    dated_orders = orders.dropna(subset="order_datetime")
    daily_counts = (
        dated_orders.groupby(["restaurant_id", dated_orders.order_datetime.dt.date])
        .size()
        .to_dict()
    )
    last_week_counts = {
        (restaurant_id, day.weekday()): count
        for (restaurant_id, day), count in daily_counts.items()
        if 1 <= (models.FORECAST_START - day).days <= 7
    }
    rows = models.restaurant_demand_forecast(spark, data_dir).collect()
    assert len(rows) == 28 * len(
        {
            restaurant_id
            for restaurant_id, day in daily_counts
            if day < models.FORECAST_START
        }
    )
    assert max(row.order_date for row in rows) == date(2025, 3, 31)
    assert all(row.actual_orders == daily_counts.get(row[:2], 0) for row in rows)
    baseline_errors = [
        last_week_counts.get((r.restaurant_id, r.order_date.weekday()), 0)
        - r.actual_orders
        for r in rows
    ]
    forecast_errors = [row.forecast_orders - row.actual_orders for row in rows]
    assert root_mean_square(forecast_errors) <= 0.9 * root_mean_square(baseline_errors)


def test_review_model_does_not_truncate_long_comments(spark, scratch):
    # Synthetic comments.
    train_examples = [
        ("superb", 5),
        ("awful", 1),
        ("the food was superb", 5),
        ("the food was awful", 1),
    ]
    rows = [
        {"review_comment": comment, "rating_value": stars}
        for comment, stars in train_examples * 20
    ]
    model = ReviewModel.fit(create_df(spark, RATINGS, rows), scratch)
    test_comments = [
        "the food " * 5_000 + "superb",
        "the food " * 5_000 + "AWFUL",
        "未知の言葉 🙃",
        None,
    ]
    scored_df = model.predict(
        create_df(
            spark, RATINGS, [{"review_comment": comment} for comment in test_comments]
        )
    )
    positive, negative, unseen, missing = (
        row["predicted_rating"] for row in records(scored_df)
    )
    assert positive > 4 and negative < 2 and unseen == missing == pytest.approx(3)


def test_review_model_learns_frequent_words_in_large_vocabulary(spark, scratch):
    # Synthetic comments.
    train_examples = [("superb", 5), ("awful", 1)] * 5_000
    train_examples += [(f"aa{i} aa{i + 1}", 3) for i in range(5_000)]
    rows = [
        {"review_comment": comment, "rating_value": stars}
        for comment, stars in train_examples
    ]
    model = ReviewModel.fit(create_df(spark, RATINGS, rows), scratch)
    positive, negative = records(model.predict(create_df(spark, RATINGS, rows[:2])))
    assert positive["predicted_rating"] > 4 and negative["predicted_rating"] < 2


def test_models_handle_empty_training_set(spark, tmp_path):
    order = {
        "order_id": 1,
        "order_status": "COMPLETED",
        "order_datetime": datetime(2025, 6, 1),
    }
    input_dir = write_tables(
        tmp_path, delivery_orders=[{**order, "platform_id": 1, "restaurant_id": 1}]
    )
    assert models.order_failure_model(spark, input_dir).collect() == [(1, False, 0)]
    assert models.restaurant_segments(spark, input_dir).isEmpty()
    assert models.restaurant_demand_forecast(spark, input_dir).isEmpty()
