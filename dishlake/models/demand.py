"""Forecast each restaurant's daily orders as its recent level times global weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, explode, floor, get, lit, when

from dishlake.functions.expressions import present
from dishlake.functions.times import truncate_to_day


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count orders per ``restaurant_id`` and ``order_date``, skipping those with no timestamp."""
    return (
        orders.filter(present("order_datetime"))
        .groupBy("restaurant_id", truncate_to_day("order_datetime").alias("order_date"))
        .agg(F.count("*").alias("order_count"))
    )


def forecast_demand(
    daily_orders: DataFrame,
    start_date: date,
    horizon_days: int = 28,
    half_life_weeks: float = 4,
) -> DataFrame:
    """Return daily ``forecast_orders`` for every restaurant with an order before ``start_date``.

    The level is an exponentially weighted mean of weekly orders since the restaurant's first week,
    with a half-life of ``half_life_weeks``. Weeks without orders count as zeros because their
    weights are included in the denominator, which avoids joining a calendar table.
    """
    history = daily_orders.filter(col("order_date") < lit(start_date))
    decay = 0.5 ** (1 / half_life_weeks)
    weeks_ago = floor((datediff(lit(start_date), "order_date") - 1) / 7)
    total_weight = (1 - F.pow(decay, F.max(weeks_ago) + 1)) / (1 - decay)
    weekly_orders = F.sum(col("order_count") * F.pow(decay, weeks_ago)) / total_weight
    levels = history.groupBy("restaurant_id").agg(weekly_orders.alias("weekly_orders"))

    weekday = F.weekday("order_date")
    weekday_counts = (
        F.sum(when(weekday == day, col("order_count")).otherwise(0)) for day in range(7)
    )
    weekday_shares = array(
        *((count + 1) / (F.sum("order_count") + 7) for count in weekday_counts)
    )
    forecast_dates = array(
        *(lit(start_date + timedelta(days=offset)) for offset in range(horizon_days))
    )
    forecast = col("weekly_orders") * get(history.agg(weekday_shares).scalar(), weekday)
    return levels.withColumn("order_date", explode(forecast_dates)).select(
        "restaurant_id", "order_date", forecast.alias("forecast_orders")
    )
