"""Write a corpus as shards, and reshard it with minimal data movement.

Documents are hash-partitioned by text into *blocks*, so identical texts are co-located. A block too
large for one file, such as a huge group of duplicates, is salted into *pieces*. A manifest lists
each piece with its file and size. Resharding solves a minimum-cost flow from the old shard sizes to
the new capacities, assigns blocks to each transfer, and rewrites only the files that lose a block.

Files are never modified or deleted. A new layout is committed once its manifest is complete, so an
interrupted run leaves the previous layout active and is safe to retry.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from dishlake.errors import ConfigurationError, MissingPathError
from dishlake.llm.text import utf8_bytes
from dishlake.llm.transfers import allocate_capacities, plan_transfers
from dishlake.sources.filesystem import Folder, escape_glob
from dishlake.sources.scratch import ScratchFolder

BLOCKS_PER_SHARD = 1024
# Split even small shards into several files to limit write amplification when resharding.
_MIN_FILES_PER_SHARD = 8
# Block, piece and file tables are broadcast up to this many rows; larger ones use a shuffle join.
_MAX_BROADCAST_ROWS = 1_000_000
_FILE_KEYS = ["batch", "shard", "part"]
_PIECE_KEYS = [*_FILE_KEYS, "block", "piece"]
_MANIFEST_SCHEMA = (
    "batch string, shard int, part long, block long, piece long, rows long, bytes long"
)


def stored_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so the size is never zero."""
    return (octet_length(utf8_bytes(text)) + 1).cast("long")


class ShardedCorpus:
    """The latest committed layout of a corpus written to ``root`` by ``write_shards``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        layouts = self.folder.subfolders("layouts")
        committed = [
            name for name in layouts if self.folder.exists(f"layouts/{name}/_COMPLETE")
        ]
        if not committed:
            raise MissingPathError(f"no sharded corpus in {root}")
        path = escape_glob(self.folder.child(f"layouts/{committed[-1]}"))
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(path)
        shard_stats = (
            self.manifest.groupBy("shard").agg(F.sum("bytes"), F.count("*")).collect()
        )
        self.sizes: dict[int, int] = {shard: size for shard, size, _ in shard_stats}
        self.piece_count: int = sum(count for _, _, count in shard_stats)

    def read(self) -> DataFrame:
        """Return the documents with their ``shard`` and ``slot`` (zero-based index in the shard).

        These two columns replace any stored columns with the same names.
        """
        shard_window = Window.partitionBy("shard").orderBy("batch", "part")
        file_offsets = (
            self.manifest.groupBy(*_FILE_KEYS)
            .agg(F.sum("rows").alias("rows"))
            .select(
                *_FILE_KEYS,
                (F.sum("rows").over(shard_window) - col("rows")).alias("first_slot"),
            )
        )
        stored = _read_files(self.spark, self.folder)
        rows = stored.select(*_FILE_KEYS, "document", "_metadata.row_index").join(
            _broadcast_if_small(file_offsets, self.piece_count), _FILE_KEYS
        )
        names = stored.schema["document"].dataType.names
        doc_cols = [
            col("document")[n].alias(n)
            for n in names
            if n.lower() not in ("shard", "slot")
        ]
        return rows.select(
            *doc_cols, "shard", expr("first_slot + row_index").alias("slot")
        )


def write_shards(
    docs: DataFrame, root: str, shard_count: int, max_file_bytes: int = 256 << 20
) -> ShardedCorpus:
    """Write ``docs`` to a new folder, assigning blocks to shards by hash without balancing sizes.

    All rows and columns are stored unchanged, including duplicate rows and rows with nulls.
    A null text is treated as empty. Documents are never split, regardless of length. An empty table
    produces a corpus with no data files.
    """
    if shard_count < 1:
        raise ValueError("a corpus needs at least one shard")
    spark = docs.sparkSession
    block_count = shard_count * BLOCKS_PER_SHARD
    folder = Folder(spark, root)
    if folder.subfolders("layouts"):
        raise ConfigurationError(f"{root} already holds a sharded corpus")
    rows = docs.select(
        struct("*").alias("document"),
        stored_size("text").alias("size"),
        pmod(xxhash64(utf8_bytes("text")), lit(block_count)).alias("block"),
    )
    with ScratchFolder(spark, "shard-blocks") as scratch:
        blocks, metrics = scratch.keep_measured(
            rows.groupBy("block").agg(F.sum("size").alias("bytes")),
            "blocks",
            total=F.sum("bytes"),
        )
        even_file_bytes = math.ceil(
            (metrics["total"] or 1) / (shard_count * _MIN_FILES_PER_SHARD)
        )
        max_file_bytes = min(max_file_bytes, even_file_bytes)
        shard_window = Window.partitionBy("shard").orderBy("block")
        blocks = (
            blocks.withColumn("shard", (col("block") % shard_count).cast("int"))
            .withColumn("offset", F.sum("bytes").over(shard_window) - col("bytes"))
            .withColumn("pieces", ceil(col("bytes") / max_file_bytes))
        )
        assigned = (
            rows.join(_broadcast_if_small(blocks, block_count), "block")
            .withColumn("piece", pmod(xxhash64("document.doc_id"), "pieces"))
            .withColumn(
                "part",
                expr(f"(offset + piece * (bytes DIV pieces)) DIV {max_file_bytes}"),
            )
        )
        folder.create_text("schema.json", docs.schema.json())
        return _commit_layout(folder, assigned, untouched=None)


def reshard(
    corpus: ShardedCorpus,
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> ShardedCorpus:
    """Redistribute the corpus into shards ``0 .. len(capacities) - 1`` with these byte capacities.

    ``zones`` maps shards to zones so that intra-zone transfers are preferred. Blocks move whole, so
    a shard may deviate from its capacity by one block per transfer. Identical texts are separated
    only if they span more than one file and no single transfer has capacity for all of them.
    """
    quotas: dict[int, dict[int, int]] = defaultdict(dict)
    for (source, target), size in plan_transfers(
        corpus.sizes, capacities, zones
    ).items():
        quotas[source][target] = size

    def assign_targets(pieces: pd.DataFrame) -> pd.DataFrame:
        return _assign_target_shards(pieces, quotas[pieces["shard"].iat[0]])

    with ScratchFolder(corpus.spark, "reshard") as scratch:
        moves = corpus.manifest.groupBy("shard").applyInPandas(
            assign_targets, f"{_MANIFEST_SCHEMA}, target int, leaving long"
        )
        moves = scratch.keep(moves, "moves")
        affected = moves.where("leaving > 0").select(*_PIECE_KEYS, "target")
        rewritten = (
            _read_files(corpus.spark, corpus.folder)
            .join(_broadcast_if_small(affected, corpus.piece_count), _PIECE_KEYS)
            .withColumn(
                "part", xxhash64(substring_index("batch", "-", 1), "shard", "part")
            )
            .withColumn("shard", col("target"))
        )
        untouched = moves.where("leaving = 0").drop("target", "leaving")
        return _commit_layout(corpus.folder, rewritten, untouched)


def reshard_evenly(corpus: ShardedCorpus, shard_count: int) -> ShardedCorpus:
    """Reshard the corpus into ``shard_count`` shards of equal size."""
    return reshard(
        corpus, allocate_capacities(sum(corpus.sizes.values()), [1] * shard_count)
    )


def _assign_target_shards(
    pieces: pd.DataFrame, quotas: Mapping[int, int]
) -> pd.DataFrame:
    """Assign a ``target`` to each piece of a source shard, and count pieces ``leaving`` each file.

    Oversized blocks are assigned first, while capacity remains. The rest follow in file order and
    fill the source shard's own quota first, so that moved pieces come from its last files.
    """
    source_shard = pieces["shard"].iat[0]
    remaining = dict(
        sorted(quotas.items(), key=lambda quota: (quota[0] != source_shard, quota[0]))
    )

    def allocate(size: int) -> int:
        candidates = (shard for shard, free in remaining.items() if free >= size)
        shard = next(candidates, max(remaining, key=remaining.get))
        remaining[shard] -= size
        return shard

    pieces = pieces.sort_values(_PIECE_KEYS, ignore_index=True)
    blocks = pieces.groupby("block", sort=False)["bytes"].sum()
    is_large = blocks > 4 * blocks.sum() / BLOCKS_PER_SHARD
    indices_by_block = pieces.groupby("block").indices
    sizes = pieces["bytes"].to_numpy()
    targets = pieces["shard"].to_numpy().copy()
    ordered = pd.concat(
        [
            blocks[is_large].sort_values(ascending=False, kind="stable"),
            blocks[~is_large],
        ]
    )
    for block, size in ordered.items():
        indices = indices_by_block[block]
        fits = size <= max(remaining.values())
        targets[indices] = (
            allocate(size)
            if fits
            else [allocate(n_bytes) for n_bytes in sizes[indices]]
        )
    pieces = pieces.assign(target=targets, leaving=targets != source_shard)
    return pieces.assign(leaving=pieces.groupby(_FILE_KEYS)["leaving"].transform("sum"))


def _commit_layout(
    folder: Folder, df: DataFrame, untouched: DataFrame | None
) -> ShardedCorpus:
    """Write one file per shard and part, then commit a manifest of new and untouched pieces."""
    spark = df.sparkSession
    batch = f"{len(folder.subfolders('layouts')):06d}-{uuid.uuid4().hex}"
    (
        df.select("document", "size", "block", "piece", "shard", "part")
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "block", "piece", "document.doc_id")
        .write.partitionBy("shard", "part")
        .option("maxRecordsPerFile", 0)
        .parquet(folder.child(f"files/batch={batch}"))
    )
    manifest = (
        _read_files(spark, folder)
        .where(col("batch") == batch)
        .groupBy(*_PIECE_KEYS)
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    )
    if untouched is not None:
        manifest = manifest.unionByName(untouched)
    manifest.write.parquet(folder.child(f"layouts/{batch}"))
    folder.create_text(f"layouts/{batch}/_COMPLETE", "")
    return ShardedCorpus(spark, folder.path)


def _read_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the data files of all layouts. Filter or join on the partition columns to prune them."""
    schema = StructType.fromDDL("size long, block long, piece long")
    schema.add(
        "document", StructType.fromJson(json.loads(folder.read_text("schema.json")))
    )
    schema.add("batch", "string").add("shard", "integer").add("part", "long")
    return spark.read.schema(schema).parquet(escape_glob(folder.child("files")))


def _broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    return broadcast(df) if max_rows <= _MAX_BROADCAST_ROWS else df
