"""Train each model on historical data, and return its holdout predictions with the actuals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dishlake.functions.measures import is_unfulfilled, null_to_zero
from dishlake.functions.text import trim_whitespace
from dishlake.functions.times import timestamp_ntz_literal
from dishlake.models.demand import forecast_demand, count_daily_orders
from dishlake.models.orders import fit_delivery_time_model, fit_failure_model
from dishlake.models.reviews import ReviewModel
from dishlake.models.segments import segment_restaurants, build_restaurant_profiles
from dishlake.schema import ORDERS, RATINGS
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table

HOLDOUT_START = datetime(2025, 2, 1)
FORECAST_START = date(2025, 3, 4)


def _train_test_split(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    is_train = col(time_column) < timestamp_ntz_literal(HOLDOUT_START)
    return df.filter(is_train), df.filter(~is_train)


def order_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout order is rejected or cancelled."""
    train_df, test_df = _train_test_split(
        read_table(spark, data_dir, ORDERS), "order_datetime"
    )
    model = fit_failure_model(train_df, ScratchFolder(spark, "failure-model"))
    predictions = model.predict(test_df, "failure_probability")
    return predictions.select(
        "order_id", is_unfulfilled().alias("is_failed"), "failure_probability"
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the delivery time in minutes for each holdout delivery."""
    actual_minutes = col("total_delivery_time_minutes")
    deliveries = read_table(spark, data_dir, ORDERS).filter(actual_minutes.isNotNull())
    train_df, test_df = _train_test_split(deliveries, "order_datetime")
    model = fit_delivery_time_model(train_df, ScratchFolder(spark, "delivery-model"))
    predictions = model.predict(test_df, "predicted_minutes")
    return predictions.select(
        "order_id", actual_minutes.alias("actual_minutes"), "predicted_minutes"
    )


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each holdout review from its comment text."""
    reviews = read_table(spark, data_dir, RATINGS).filter(
        trim_whitespace("review_comment") != ""
    )
    train_df, test_df = _train_test_split(reviews, "rating_date")
    model = ReviewModel.fit(train_df, ScratchFolder(spark, "review-model"))
    return model.predict(test_df).select(
        "rating_id", "rating_value", "predicted_rating"
    )


def restaurant_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order counts per restaurant over a four-week horizon."""
    daily_orders = count_daily_orders(read_table(spark, data_dir, ORDERS))
    join_keys = ["restaurant_id", "order_date"]
    actuals = daily_orders.filter(col("order_date") >= lit(FORECAST_START))
    joined = forecast_demand(daily_orders, FORECAST_START).join(
        actuals, join_keys, "left"
    )
    return joined.select(
        *join_keys,
        null_to_zero("order_count").alias("actual_orders"),
        "forecast_orders",
    )


def restaurant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster restaurants with at least five orders into four segments by sales profile."""
    profiles = build_restaurant_profiles(read_table(spark, data_dir, ORDERS))
    return segment_restaurants(profiles, ScratchFolder(spark, "segments"))
