"""Upsert a stream of out-of-order feed rows into the orders table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from dishlake.plans.feeds import FeedBatch
from dishlake.schema import ORDER_KEY, define_table
from dishlake.sources.feeds import Feed
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Transaction, Warehouse
from dishlake.streaming.batches import start_batch_writer


def upsert_orders(
    stream_df: DataFrame, warehouse: Warehouse, feed: Feed, interval: str | None = None
) -> StreamingQuery:
    """Load each batch like ``load_feed``, but never overwrite a row with a higher ``row_seq``.

    A state table tracks the last ``row_seq`` applied to each order. Restaurants are resolved in
    arrival order, which does not affect the result for feeds without external ids.
    """
    state_table = define_table(
        f"{feed.name}_last_rows",
        platform_id="bigint",
        platform_order_id="string",
        row_seq="bigint",
    )

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        with ScratchFolder(warehouse.spark, "order-stream") as scratch:
            batch = FeedBatch.prepare(warehouse, feed, batch_df, scratch)
            latest_df = scratch.keep(
                _get_latest_rows(batch.staged, txn.read(state_table)), "winners"
            )
            flags_df = latest_df.select("row_seq", lit(True).alias("to_orders"))
            staged_df = batch.staged.drop("to_orders").join(flags_df, "row_seq", "left")
            update_state = partial(
                txn.replace_keys, state_table, latest_df.select(*ORDER_KEY), latest_df
            )
            replace(batch, staged=staged_df).write(txn, update_state)

    return start_batch_writer(stream_df, warehouse, feed.name, apply_batch, interval)


def _get_latest_rows(staged_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return each order's highest ``row_seq`` in the batch, if it exceeds any already applied."""
    latest_df = (
        staged_df.filter("to_orders")
        .groupBy(*ORDER_KEY)
        .agg(F.max("row_seq").alias("row_seq"))
    )
    previous_df = state_df.withColumnRenamed("row_seq", "earlier_seq")
    stale_df = previous_df.join(latest_df, ORDER_KEY).filter(
        col("earlier_seq") >= col("row_seq")
    )
    return latest_df.join(stale_df.select(*ORDER_KEY), ORDER_KEY, "left_anti")
