"""Single-pass profiling of large tables using mergeable sketches and partial aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from dishlake.frames import union_all
from dishlake.functions.expressions import present
from dishlake.functions.measures import null_to_zero
from dishlake.functions.text import trim_whitespace
from dishlake.functions.times import truncate_to_month

_METRICS = ("order_value", "total_delivery_time_minutes")
_PERCENTILES_TYPE = "array<decimal(12,2)>"


def estimate_order_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate order value and delivery time percentiles per platform.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [pct / 100 for pct in percentiles]
    summaries = [
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(metric, fractions, accuracy)
            .cast(_PERCENTILES_TYPE)
            .alias("at"),
        )
        for metric in _METRICS
    ]
    estimates = explode(map_from_arrays(lit(list(percentiles)), "at")).alias(
        "pct", "estimate"
    )
    return (
        orders.groupBy("platform_id")
        .agg(array(*summaries).alias("metrics"))
        .select("platform_id", inline("metrics"))
        .select("platform_id", "metric", "value_count", estimates)
        .select("platform_id", "metric", "pct", "value_count", "estimate")
    )


def estimate_active_restaurants(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct restaurants with orders per platform and month, per platform, and overall.

    Totals are computed by merging the monthly HyperLogLog sketches, so orders are scanned once.
    Each sketch has ``2 ** lg_config_k`` registers; the default gives a standard error below 1%.
    """
    monthly_sketches = (
        orders.filter(present("order_datetime"))
        .groupBy(
            "platform_id", truncate_to_month("order_datetime").alias("order_month")
        )
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("restaurant_id", lg_config_k).alias("sketch"),
        )
    )
    agg_exprs = (
        null_to_zero(F.sum("order_count")).alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("restaurant_estimate"),
    )
    keys = ["platform_id", "order_month"]
    keys_by_grain = {"month": keys, "platform": keys[:1], "all": []}
    return union_all(
        monthly_sketches.groupBy(*group_keys)
        .agg(*agg_exprs)
        .select(
            lit(grain).alias("grain"),
            *(key if key in group_keys else lit(None).alias(key) for key in keys),
            "order_count",
            "restaurant_estimate",
        )
        for grain, group_keys in keys_by_grain.items()
    )


def find_frequent_restaurants(
    feeds: Mapping[str, DataFrame], min_percent: float = 1
) -> DataFrame:
    """Return restaurants that make up at least ``min_percent`` of a feed's non-blank names.

    Counts are exact: partial aggregation already collapses frequent names within each task, and a
    frequent-items sketch would need a second scan to count them.
    """
    restaurant_names = union_all(
        df.select(
            lit(feed_name).alias("table_name"),
            trim_whitespace("restaurant").alias("restaurant_name"),
        )
        for feed_name, df in feeds.items()
    )
    name_counts = (
        restaurant_names.filter(col("restaurant_name") != "")
        .groupBy(*restaurant_names.columns)
        .count()
    )
    feed_totals = name_counts.groupBy("table_name").agg(
        F.sum("count").alias("feed_rows")
    )
    # One row per feed, so it is safe to broadcast; a shuffle join would put each feed in one task.
    return (
        name_counts.join(broadcast(feed_totals), "table_name")
        .filter(col("count") * 100 >= col("feed_rows") * min_percent)
        .select(
            "table_name",
            "restaurant_name",
            "feed_rows",
            col("count").alias("row_estimate"),
        )
    )
