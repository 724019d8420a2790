"""Predict order outcomes from features available when the order is placed.

A per-platform regression on the order's features gives a baseline prediction. A per-restaurant
offset then corrects it, with less shrinkage towards zero the more orders the restaurant has had.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    floor,
    hour,
    lit,
    log2,
    weekday,
)

from dishlake.functions.expressions import present
from dishlake.functions.measures import is_unfulfilled, null_to_zero
from dishlake.models.terms import TermRegression, clip
from dishlake.sources.scratch import ScratchFolder

_PRIOR_ROWS = 20


@dataclass(frozen=True)
class OrderModel:
    """A fitted model that predicts one value per order, clipped between 0 and ``highest``."""

    circumstances: TermRegression
    restaurant_offsets: DataFrame
    highest: float

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        label: Column,
        highest: float,
        prior_orders: int,
        scratch: ScratchFolder,
    ) -> OrderModel:
        """Fit the model. A restaurant's offset is shrunk by half at ``prior_orders`` orders."""
        labelled = orders.withColumn("label", label.cast("double")).filter(
            present("label")
        )
        featurized = labelled.withColumns(_feature_columns())
        examples = featurized.groupBy("platform_id", *_feature_columns()).agg(
            avg("label").alias("label"), count("*").alias("weight")
        )
        baseline_model = TermRegression.fit(
            _with_features(examples), scratch, _PRIOR_ROWS
        )
        offset = F.sum(col("label") - col("prediction")) / (count("*") + prior_orders)
        predictions = baseline_model.predict(_with_features(featurized))
        offsets = predictions.groupBy("restaurant_id").agg(
            offset.alias("restaurant_offset")
        )
        return cls(baseline_model, scratch.keep(offsets, "restaurant-offsets"), highest)

    def predict(self, orders: DataFrame, output_column: str) -> DataFrame:
        """Add the prediction as ``output_column``. Unseen restaurants get an offset of zero."""
        predictions = self.circumstances.predict(
            _with_features(orders.withColumns(_feature_columns()))
        )
        corrected = col("prediction") + null_to_zero("restaurant_offset")
        return predictions.join(
            self.restaurant_offsets, "restaurant_id", "left"
        ).select(*orders.columns, clip(corrected, 0, self.highest).alias(output_column))


def fit_failure_model(orders: DataFrame, scratch: ScratchFolder) -> OrderModel:
    """Model the probability of rejection or cancellation. Failures are rare, so the prior is strong."""
    return OrderModel.fit(
        orders, is_unfulfilled(), highest=1, prior_orders=10, scratch=scratch
    )


def fit_delivery_time_model(orders: DataFrame, scratch: ScratchFolder) -> OrderModel:
    """Model the delivery time in minutes."""
    minutes = col("total_delivery_time_minutes")
    return OrderModel.fit(
        orders, minutes, highest=math.inf, prior_orders=3, scratch=scratch
    )


def _feature_columns() -> dict[str, Column]:
    """Return features, bucketed to keep their combined cardinality low at any order volume."""
    return {
        "hour": hour("order_datetime"),
        "weekday": weekday("order_datetime"),
        "fulfilment": col("delivery_type"),
        "value_band": floor(2 * log2(col("order_value") + 1)),
        "basket_band": floor(2 * log2("basket_size")),
        "is_discounted": col("discount_amount") > 0,
    }


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``terms``: the platform and its cross with each feature. Nulls get their own term."""
    platform = col("platform_id").cast("string")
    terms = (
        concat_ws(":", platform, lit(name), col(name)) for name in _feature_columns()
    )
    return df.withColumn("terms", array(platform, *terms))
