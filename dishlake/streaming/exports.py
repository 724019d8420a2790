"""Watch a directory and load CSV exports into the warehouse as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from dishlake.plans.ingest import LoadOptions, apply_exports, finalize_load
from dishlake.sources.filesystem import escape_glob
from dishlake.sources.warehouse import Warehouse
from dishlake.streaming.batches import start_batch_writer

FILES_PER_BATCH = 100_000


def list_in_arrival_order(
    arrivals: DataFrame, integration: str | None = None
) -> DataFrame:
    """Build the file listing for one micro-batch, numbering files from oldest to newest.

    The unpartitioned window relies on the stream limiting the batch size.
    """
    return arrivals.select(
        row_number().over(Window.orderBy("modified_at", "location")).alias("file_id"),
        col("location").alias("file_path"),
        lit(integration).cast("string").alias("requested_integration"),
        "location",
    )


def watch_exports(
    warehouse: Warehouse,
    source_dir: str,
    to_listing: Callable[[DataFrame], DataFrame] = list_in_arrival_order,
    options: LoadOptions = LoadOptions(),
    interval: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each new file in ``source_dir`` once, with the same rules as ``ingest_listing``.

    The stream only discovers files: the ``content`` column is pruned, so they are not read here.
    ``to_listing`` builds a listing from the ``location`` and ``modified_at`` of a batch's files.
    """
    reader = warehouse.spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files_df = reader.load(escape_glob(source_dir), recursiveFileLookup=True)
    return start_batch_writer(
        files_df.select("path", "modificationTime").toDF("location", "modified_at"),
        warehouse,
        "exports",
        lambda txn, arrivals: apply_exports(txn, to_listing(arrivals), options),
        interval,
        afterwards=lambda: finalize_load(warehouse),
    )
