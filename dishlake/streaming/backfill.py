"""Backfill the streaming jobs from stored feeds and archived exports, one chunk at a time.

Use this to load historical data into a new stream. Each chunk is written to the stream's source
directory, then the query starts from its checkpoint, processes the available data and stops.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dishlake.frames import get_parallelism
from dishlake.plans.ingest import LoadOptions
from dishlake.session import override_settings
from dishlake.sources.archive import unpack_archive
from dishlake.sources.feeds import Feed
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Warehouse
from dishlake.streaming.batches import read_feed_stream
from dishlake.streaming.exports import watch_exports

DEFAULT_NUM_CHUNKS = 3

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)
_IGNORE_LOCALITY_KEY = "spark.sql.sources.ignoreDataLocality"
_MAX_INT = 2**31 - 1


def backfill_feeds(
    feed_dfs: Mapping[Feed, DataFrame],
    start_query: Callable[..., StreamingQuery],
    num_chunks: int = DEFAULT_NUM_CHUNKS,
) -> None:
    """Replay all feed rows, in arbitrary order, through ``start_query(*streams)``."""
    spark = next(iter(feed_dfs.values())).sparkSession
    chunk_col = pmod(xxhash64("row_seq"), lit(num_chunks))
    with ScratchFolder(spark, "backfill") as scratch:
        source_dirs = {feed: scratch.new_path(feed.name) for feed in feed_dfs}
        for chunk_id in range(num_chunks):
            for feed, df in feed_dfs.items():
                df.filter(chunk_col == chunk_id).write.mode("append").parquet(
                    source_dirs[feed]
                )
            streams = (
                read_feed_stream(spark, feed, path)
                for feed, path in source_dirs.items()
            )
            start_query(*streams).awaitTermination()


def backfill_exports(
    archive_df: DataFrame, warehouse: Warehouse, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> None:
    """Replay all archived exports through ``watch_exports`` in ``file_id`` order."""
    spark = warehouse.spark
    options = LoadOptions(max_path_length=None)
    with ScratchFolder(spark, "backfill") as scratch:
        source_dir = scratch.new_path("arrivals")
        for chunk_df in _split_by_file_id(archive_df, num_chunks):
            listing_df = unpack_archive(chunk_df, source_dir, scratch)
            to_listing = partial(listing_df.join, on="location", how="left_semi")
            with override_settings(spark, _file_listing_settings(spark, source_dir)):
                watch_exports(
                    warehouse, source_dir, to_listing, options, files_per_batch=None
                ).awaitTermination()


def _file_listing_settings(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Return Spark settings for the file source's second listing of each batch's files.

    On a mounted filesystem, parallel listing would only return what the driver has just listed,
    so it is disabled. On remote storage each lookup is a request, so listing stays parallel, but is
    capped to avoid one task per file. The stream reads no content, so block locations are skipped.
    """
    settings = {
        _LISTING_PARALLELISM_KEY: str(get_parallelism(spark)),
        _IGNORE_LOCALITY_KEY: "true",
    }
    if source_dir.startswith("file:"):
        settings[_PARALLEL_LISTING_THRESHOLD_KEY] = str(_MAX_INT)
    return settings


def _split_by_file_id(archive_df: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    bounds = archive_df.approxQuantile(
        "file_id", [n / num_chunks for n in range(1, num_chunks)], 0.01
    )
    file_id = col("file_id").cast("double")
    for low, high in pairwise([-math.inf, *sorted(set(bounds)), math.inf]):
        yield archive_df.filter((file_id > low) & (file_id <= high))
