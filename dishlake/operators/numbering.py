"""Assign ordered sequence numbers without shuffling all rows to a single partition.

A load assigns each row ``seq``, a small positive number in load order. It is used both to order
rows and to derive new ids, as the highest stored id plus the ``seq`` of the inserting row. Ids
therefore need no shuffle and are deterministic across retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from dishlake.frames import get_parallelism
from dishlake.sources.scratch import ScratchFolder

_MAX_RANGES = 2_000
_SINGLE_RANGE_MAX_ROWS = 20_000
# Keys with a larger mean gap than this are ranked, because offsets would waste ids.
_MAX_MEAN_GAP = 1_000


def with_running_totals(
    rows: DataFrame,
    order_by: str,
    partition_by: Sequence[str] = (),
    max_rows: int | None = None,
    **measures: Column,
) -> DataFrame:
    """Add an inclusive running total for each of the ``measures``, named after its keyword.

    ``order_by`` must be numeric and unique within each partition. Its quantiles split the rows into
    ranges that are summed in parallel; only the range totals, one row each, share a single window.
    This scans ``rows`` three times, and is skipped if ``max_rows`` shows that they fit in one range.
    """
    if max_rows is not None and max_rows <= _SINGLE_RANGE_MAX_ROWS:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return rows.withColumns(
            {name: F.sum(col).over(window) for name, col in measures.items()}
        )

    bucketed_df = _with_order_range(rows, order_by).withColumns(measures)
    range_key = [*partition_by, "order_range"]
    offset_window = Window.partitionBy(*partition_by).orderBy("order_range")
    offset_columns = [
        (F.sum(name).over(offset_window) - F.col(name)).alias(name) for name in measures
    ]
    offsets_df = (
        bucketed_df.groupBy(*range_key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(*range_key, struct(*offset_columns).alias("carried"))
    )
    range_window = Window.partitionBy(*range_key).orderBy(order_by)
    totals = {
        name: F.sum(name).over(range_window) + F.col("carried")[name]
        for name in measures
    }
    return (
        bucketed_df.join(offsets_df, range_key)
        .withColumns(totals)
        .drop("order_range", "carried")
    )


def materialize_with_seq(
    rows: DataFrame, key: str, scratch: ScratchFolder, **extra_metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and add ``seq``, increasing with the unique numeric column ``key``.

    Also returns ``row_count`` and any ``extra_metrics``, collected during materialization.
    """
    key_stats = {"lowest": F.min(key), "highest": F.max(key), "row_count": count("*")}
    materialized_df, metrics = scratch.keep_measured(
        rows, "rows", **key_stats, **extra_metrics
    )
    min_key, max_key, row_count = (metrics[name] or 0 for name in key_stats)
    if max_key - min_key <= _MAX_MEAN_GAP * row_count:
        return materialized_df.withColumn("seq", F.col(key) - min_key + 1), metrics
    ranked_df = with_running_totals(
        materialized_df, key, max_rows=row_count, seq=lit(1)
    )
    return scratch.keep(ranked_df, "ranked-rows"), metrics


def with_line_seq(lines_df: DataFrame) -> DataFrame:
    """Add ``seq`` to materialized lines, ordered by ``file_id`` and then ``line_no``."""
    files_df = lines_df.groupBy("file_id").agg(F.max("line_no").alias("last_line"))
    end_offsets_df = with_running_totals(
        files_df, "file_id", last_seq=F.col("last_line")
    )
    seq = F.col("last_seq") - F.col("last_line") + F.col("line_no")
    return lines_df.join(end_offsets_df, "file_id").select(
        *lines_df.columns, seq.alias("seq")
    )


def _with_order_range(rows: DataFrame, order_by: str) -> DataFrame:
    """Add ``order_range``, the row's quantile bucket by ``order_by``.

    The splits are constants in the query plan, so bucketing is deterministic across retries.
    """
    num_ranges = min(max(get_parallelism(rows.sparkSession), 2), _MAX_RANGES)
    quantiles = rows.approxQuantile(
        order_by, [i / num_ranges for i in range(1, num_ranges)], 0.1 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    return Bucketizer(
        splits=splits, inputCol=order_by, outputCol="order_range"
    ).transform(rows)
