"""Read a folder of CSV exports into DataFrames of files, lines and cells.

Reading is driven by a *listing*: one row per file with its ``file_id`` (the load order),
``file_path`` (its name in the audit trail), ``requested_integration`` and ``location``.

Spark's built-in readers are unsuitable because they provide no line numbers, skip empty files
and can't hash files over 2 GiB. Instead, a first pass hashes each file and indexes its
line-aligned blocks. The blocks of the files to be loaded are then distributed across tasks, so
large files are parsed in parallel, previously loaded files are not read twice, and raw lines are
never shuffled.
"""

from __future__ import annotations

import logging
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    concat,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import from_arrow_type

from dishlake.errors import MissingPathError
from dishlake.frames import repartition_across_cores, union_all
from dishlake.functions.csv import (
    header_positions,
    select_cells,
    split_headers,
    split_lines,
)
from dishlake.operators.numbering import materialize_with_seq
from dishlake.schema import define_table
from dishlake.sources import file_tasks
from dishlake.sources.filesystem import Folder
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import create_literal_df

log = logging.getLogger(__name__)

FIRST_DATA_LINE = 2
BLOCK_BYTES = 2**20
_BATCH_BYTES = 8 * 2**20
# Marker, checksum and temporary files written by Hadoop, Spark, macOS and this package.
_IGNORED_PATH_PATTERN = (
    r"/(_SUCCESS|_temporary|_spark_metadata|\.DS_Store|\.[^/]*\.crc|\.draft-\w+)$"
)

LISTING = define_table(
    "listing",
    file_id="bigint",
    file_path="string",
    requested_integration="string",
    location="string",
)

_BLOCK_TYPE = pa.struct(
    {"offset": pa.int64(), "length": pa.int64(), "first_line": pa.int64()}
)
_INSPECTION_TYPE = pa.struct(
    {
        "file_hash": pa.string(),
        "byte_count": pa.int64(),
        "header_line": pa.string(),
        "total_rows": pa.int64(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def list_exports(
    path: str, scratch: ScratchFolder, integration: str | None = None
) -> DataFrame:
    """Return the listing for a single file, or for all files under a folder in path order.

    Only known marker files such as ``_SUCCESS`` are skipped, and their count is logged.
    """
    if not path or not (folder := Folder(scratch.spark, path)).exists():
        raise MissingPathError(f"there is no file or folder {path!r}")
    filesystem, root = file_tasks.locate(folder.path)
    if filesystem.get_file_info(root).is_file:
        return create_literal_df(
            scratch.spark, [(1, str(path), integration, folder.path)], LISTING.ddl
        )
    sorted_files = _list_files_recursively(folder.path, scratch).orderBy("name")
    indexed_files = sorted_files.withColumn("place", monotonically_increasing_id())
    numbered_files, _ = materialize_with_seq(indexed_files, "place", scratch)
    return numbered_files.select(
        col("seq").alias("file_id"),
        concat(lit(str(path).rstrip("/")), "name").alias("file_path"),
        lit(integration).cast("string").alias("requested_integration"),
        concat(lit(folder.path), "name").alias("location"),
    )


def _list_files_recursively(root: str, scratch: ScratchFolder) -> DataFrame:
    """List files breadth-first, distributing each level's folders across tasks."""
    is_ignored = col("name").rlike(_IGNORED_PATH_PATTERN)
    is_data_folder = col("is_folder") & ~is_ignored
    folders = create_literal_df(scratch.spark, [("",)], "name string")
    files_by_level = []
    while True:
        entries = repartition_across_cores(folders, "name").mapInArrow(
            partial(file_tasks.list_folders, root=root),
            "name string, is_folder boolean",
        )
        entries, counts = scratch.keep_measured(
            entries,
            "entries",
            folders=count_if(is_data_folder),
            markers=count_if(is_ignored),
        )
        if counts["markers"]:
            log.info("passing over %d marker files below %s", counts["markers"], root)
        files_by_level.append(
            entries.where(~col("is_folder") & ~is_ignored).select("name")
        )
        if not counts["folders"]:
            return union_all(files_by_level)
        folders = entries.where(is_data_folder).select("name")


def inspect_exports(listing: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add file metadata to a listing, reading each file once.

    Adds the SHA-256 ``file_hash``, ``byte_count``, ``header_line`` (null for an empty file),
    trimmed ``headers``, ``total_rows`` excluding the header, and ``blocks`` for ``read_lines``.
    """

    @arrow_udf(from_arrow_type(_INSPECTION_TYPE))
    def inspect_udf(locations: pa.Array) -> pa.Array:
        return file_tasks.inspect_files(locations, block_bytes, _INSPECTION_TYPE)

    # Mark the UDF non-deterministic so that filter pushdown can't cause a second read.
    metadata = inspect_udf.asNondeterministic()("location")
    return (
        repartition_across_cores(listing, "file_id")
        .withColumn("found", metadata)
        .select(*listing.columns, "found.*")
        .withColumn("headers", split_headers(col("header_line")))
    )


def read_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Read inspected files into one row per data line, with ``line_no`` and ``raw_line``.

    The ``carried`` columns are passed through. The header is line 1 and is skipped. Blank lines
    are kept.
    """
    blocks = files.where(col("total_rows") > 0).select(
        *carried, "location", inline("blocks")
    )
    text_blocks = repartition_across_cores(blocks, "location", "offset").mapInArrow(
        partial(file_tasks.read_blocks, batch_bytes=_BATCH_BYTES),
        blocks.withColumn("text", lit(None).cast("string")).schema,
    )
    return split_blocks_into_lines(text_blocks, *carried)


def split_blocks_into_lines(blocks: DataFrame, *carried: str) -> DataFrame:
    """Explode each block's ``text`` into data lines, numbered starting at its ``first_line``."""
    lines = posexplode(split_lines("text")).alias("index", "raw_line")
    return (
        blocks.select(*carried, "first_line", lines)
        .select(
            *carried, (col("first_line") + col("index")).alias("line_no"), "raw_line"
        )
        .where(col("line_no") >= FIRST_DATA_LINE)
    )


def read_cells(files: DataFrame) -> DataFrame:
    """Return one trimmed string ``cell`` per file, data line and distinct ``header``.

    Short lines are padded with empty cells and extra cells are dropped. For duplicate headers,
    the rightmost column is used.
    """
    distinct_headers = array_distinct("headers")
    files_with_positions = files.withColumns(
        {
            "names": distinct_headers,
            "positions": header_positions("headers", distinct_headers),
        }
    )
    lines = read_lines(files_with_positions, "file_id", "names", "positions")
    cells = arrays_zip("names", select_cells(col("raw_line"), "positions"))
    return lines.select("file_id", "line_no", inline(cells).alias("header", "cell"))
