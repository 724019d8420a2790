"""The export archive, a table that stores one complete CSV file per row."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, octet_length, sha2

from dishlake.frames import repartition_if_small
from dishlake.functions.csv import first_line, count_data_lines, split_headers
from dishlake.schema import define_table
from dishlake.sources import file_tasks
from dishlake.sources.exports import LISTING, split_blocks_into_lines
from dishlake.sources.filesystem import Folder
from dishlake.sources.scratch import ScratchFolder

EXPORT_ARCHIVE = define_table(
    "export_files",
    file_id="bigint",
    file_path="string",
    received_at="timestamp_ntz",
    requested_integration="string",
    file_text="string",
)


def unpack_archive(
    archive: DataFrame, output_dir: str, scratch: ScratchFolder
) -> DataFrame:
    """Write each export byte for byte to ``<output_dir>/<file_id>.csv`` and return the listing."""
    target = Folder(archive.sparkSession, output_dir)
    filesystem, path = file_tasks.locate(target.path)
    filesystem.create_dir(path)

    @arrow_udf("string")
    def write_udf(locations: pa.Array, contents: pa.Array) -> pa.Array:
        return file_tasks.write_files(locations, contents)

    location = concat(
        lit(f"{target.path}/"), col("file_id").cast("string"), lit(".csv")
    )
    exports = repartition_if_small(archive, "file_id")
    written_files = exports.withColumn(
        "location", write_udf.asNondeterministic()(location, "file_text")
    )
    return scratch.keep(LISTING.conform(written_files), "listing")


def inspect_archive(archive: DataFrame) -> DataFrame:
    """Add file metadata to archived exports, as ``inspect_exports`` does for files in storage."""
    text = col("file_text")
    return archive.select(
        "*",
        sha2(text, 256).alias("file_hash"),
        octet_length(text).cast("bigint").alias("byte_count"),
        first_line(text).alias("header_line"),
        count_data_lines(text).alias("total_rows"),
    ).withColumn("headers", split_headers(col("header_line")))


def read_archived_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Split ``file_text`` into the same output as ``read_lines``, without a shuffle."""
    block_cols = (
        col("file_text").alias("text"),
        lit(1).cast("bigint").alias("first_line"),
    )
    return split_blocks_into_lines(files.select(*carried, *block_cols), *carried)
