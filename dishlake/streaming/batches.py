"""Stream incoming feed files and apply each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dishlake.sources.feeds import Feed
from dishlake.sources.filesystem import escape_glob
from dishlake.sources.warehouse import Transaction, Warehouse


def read_feed_stream(
    spark: SparkSession, feed: Feed, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``source_dir``."""
    reader = spark.readStream.schema(feed.table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(escape_glob(source_dir))


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"1 minute"``, or ``availableNow`` if not given."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    afterwards: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that commits ``apply_batch(txn, batch_df)`` atomically with each batch id.

    Spark may replay the last batch after a restart; the committed id makes the replay a no-op.
    The ``afterwards`` callback runs after every batch, including replays. The checkpoint is stored
    inside the warehouse so that the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if not warehouse.has_batch(stream_name, batch_id):
            with warehouse.change() as txn:
                apply_batch(txn, batch_df)
                txn.record_batch(stream_name, batch_id)
        afterwards()

    checkpoint = warehouse.folder.child(f"checkpoints/{stream_name}")
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(writer, interval).start()
