"""Cluster restaurants into segments by order value, time of day and failure rate."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, stddev_pop

from dishlake.concurrency import run_concurrently
from dishlake.functions.expressions import present
from dishlake.functions.measures import is_unfulfilled, mean
from dishlake.sources.scratch import ScratchFolder

LUNCH_HOURS = (11, 12, 13, 14)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3)

_FEATURE_COLUMNS = ("avg_value", "lunch_share", "night_share", "failed_share")


def build_restaurant_profiles(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """Compute clustering features for each restaurant with at least ``min_orders`` orders.

    Orders with a null value or timestamp are ignored.
    """

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    hour = F.hour("order_datetime")
    profiles = (
        orders.filter(present("order_value", "order_datetime"))
        .groupBy("restaurant_id")
        .agg(
            count("*").alias("order_count"),
            mean("order_value").alias("avg_value"),
            fraction_where(hour.isin(*LUNCH_HOURS)).alias("lunch_share"),
            fraction_where(hour.isin(*NIGHT_HOURS)).alias("night_share"),
            fraction_where(is_unfulfilled()).alias("failed_share"),
        )
    )
    return profiles.filter(col("order_count") >= min_orders).drop("order_count")


def segment_restaurants(
    profiles: DataFrame,
    scratch: ScratchFolder,
    num_segments: int = 4,
    num_runs: int = 3,
) -> DataFrame:
    """Add ``segment`` from the lowest-cost of several k-means runs on standardised features."""
    profiles, stats = scratch.keep_measured(
        profiles,
        "profiles",
        rows=count("*"),
        **{f"{feature}_mean": avg(feature) for feature in _FEATURE_COLUMNS},
        **{f"{feature}_spread": stddev_pop(feature) for feature in _FEATURE_COLUMNS},
    )
    if not stats["rows"]:
        return profiles.withColumn("segment", lit(0))

    def standardise(feature: str) -> Column:
        stddev = stats[f"{feature}_spread"]
        return (
            (col(feature) - stats[f"{feature}_mean"]) / stddev if stddev else lit(0.0)
        )

    features = profiles.withColumn(
        "features", array_to_vector(array(*map(standardise, _FEATURE_COLUMNS)))
    )
    estimators = (
        KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        )
        for seed in range(num_runs)
    )
    models = run_concurrently(
        scratch.spark, *(partial(estimator.fit, features) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
