"""Stream-stream join of orders with their reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from dishlake.frames import prevent_filter_pushdown, get_parallelism
from dishlake.functions.expressions import present
from dishlake.functions.numbers import parse_amount
from dishlake.functions.times import parse_timestamp
from dishlake.operators.normalize import trim_columns
from dishlake.schema import MAX_LENGTH, define_table
from dishlake.session import override_settings
from dishlake.sources.tables import table_path
from dishlake.streaming.batches import with_trigger

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

REVIEW_PAIRS = define_table(
    "review_pairs",
    order_row="bigint",
    rating_row="bigint",
    platform_order_id="string",
    days_after="int",
    order_value="double",
    rating_value="double",
)


def join_orders_with_reviews(
    orders_df: DataFrame, reviews_df: DataFrame, max_days: int = 7, num_shards: int = 4
) -> DataFrame:
    """Join each order row to the review rows with the same order id dated 0 to ``max_days`` later.

    Either side can arrive arbitrarily late, so the join has no watermark and keeps a narrow
    projection of both sides in the state store. Dates are bucketed into periods of ``max_days + 1``
    days, and each review is replicated to the one or two periods that can contain its orders. This
    limits comparisons for a placeholder id to a few days. To reduce skew, orders are also salted
    across ``num_shards`` keys and reviews, the smaller side, are replicated to every shard. Do not
    change ``max_days`` or ``num_shards`` for an existing checkpoint.
    """
    order_side = _prepare_join_side(orders_df, "order", "time_ordered", "ticket_size")
    review_side = _prepare_join_side(
        reviews_df, "rating", "rating_date", "rating_value"
    )
    review_side = review_side.filter(present("rating_value"))
    order_side = order_side.withColumn(
        "shard", pmod(F.hash("order_row"), lit(num_shards))
    )
    review_side = review_side.withColumn("shard", explode(lit(list(range(num_shards)))))

    def to_period(date_col: str, days_before: int = 0) -> Column:
        return floor((unix_date(date_col) - days_before) / (max_days + 1))

    periods = sequence(to_period("rating_day", max_days), to_period("rating_day"))
    order_side = order_side.withColumn("period", to_period("order_day"))
    review_side = review_side.withColumn("period", explode(periods))
    pairs_df = order_side.join(review_side, ["platform_order_id", "period", "shard"])
    pairs_df = pairs_df.withColumn("days_after", datediff("rating_day", "order_day"))
    return REVIEW_PAIRS.conform(pairs_df.filter(col("days_after").between(0, max_days)))


def write_pairs(
    pairs_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append the pairs to ``<output_dir>/review_pairs.parquet`` with exactly-once semantics.

    Join state is stored in RocksDB rather than on the heap, unless the session configures a state
    store provider. State partitions are never coalesced, so their number is sized to the cluster.
    """
    spark = pairs_df.sparkSession
    state_settings = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ),
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    writer = pairs_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    with override_settings(spark, state_settings):
        return with_trigger(writer, interval).start(
            table_path(output_dir, REVIEW_PAIRS), "parquet"
        )


def _prepare_join_side(
    df: DataFrame, prefix: str, time_col: str, value_col: str
) -> DataFrame:
    parsed_df = trim_columns(df, "order_ref", time_col).select(
        col("row_seq").alias(f"{prefix}_row"),
        col("order_ref").alias("platform_order_id"),
        parse_timestamp(col(time_col)).cast("date").alias(f"{prefix}_day"),
        parse_amount(col(value_col)).alias(f"{prefix}_value"),
    )
    has_order_id = length("platform_order_id").between(
        1, MAX_LENGTH["platform_order_id"]
    )
    return prevent_filter_pushdown(parsed_df).filter(
        has_order_id & present(f"{prefix}_day")
    )
