"""Approximate nearest neighbour search by Euclidean distance, using one proximity graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense regions and duplicate
vectors cannot cause skew. Each shard's graph is built in one task, and the index is a table with
one row per node. Queries are replicated to every shard in blocks, and the per-shard results are
merged with a top-k.

Input tables need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row is skipped
if its id is null, or its vector is null, empty, zero, or has a null or non-finite component.
Vectors are compared only with vectors of the same dimension.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, exists, forall, row_number, size

from dishlake.frames import repartition_across_cores
from dishlake.llm.arrays import concat_ranges
from dishlake.llm.blocks import cogroup_blocks, replicate_to_blocks, hash_to_block
from dishlake.llm.proximity_graph import beam_search, build_graph
from dishlake.sources.scratch import ScratchFolder

_QUERY_BATCH_SIZE = 256
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphSettings:
    """Index settings. A higher ``degree``, ``build_beam`` or ``alpha`` trades speed for recall."""

    shard_rows: int = 4096
    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2

    def __post_init__(self) -> None:
        if min(self.shard_rows, self.degree, self.build_beam, self.alpha) < 1:
            raise ValueError(f"a graph needs settings of at least 1, not {self}")


def build_index(
    vectors: DataFrame,
    scratch: ScratchFolder,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Build an index of all valid vectors. The result is a plain table that can be saved for reuse.

    Identical vectors in a shard share one node, and duplicate rows are indexed once. Empty input
    gives an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    shard_counts = valid_df.groupBy("dims").agg(
        ceil(count("*") / settings.shard_rows).alias("shards")
    )
    sharded_df = valid_df.join(scratch.keep(shard_counts, "shards"), "dims").select(
        *valid_df.columns, hash_to_block(col("shards"), "vec_id").alias("shard")
    )
    vector_type = valid_df.schema["vector"].dataType.simpleString()
    nodes = (
        repartition_across_cores(sharded_df, "dims", "shard")
        .groupBy("dims", "shard")
        .applyInArrow(
            lambda shard: _index_shard(shard, settings),
            f"dims int, shard int, vector {vector_type}, node int, vec_ids array<long>,"
            " edges array<int>",
        )
    )
    return scratch.keep(nodes, "index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 96,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, and the score is the exact distance in double precision. A query never matches
    its own id, and matches all vectors if there are fewer than ``k``. Ties go to the lower id.
    Duplicate ids on either side are deduplicated, keeping the smallest distance. Each task handles
    about ``block_rows`` queries.
    """
    queries = _filter_valid_vectors(queries)
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    shard_counts = index.groupBy("dims").agg((F.max("shard") + 1).alias("shards"))
    shard_queries = (
        queries.join(shard_counts, "dims")
        .withColumn("shard", replicate_to_blocks(col("shards")))
        .withColumn("block", hash_to_block(num_blocks, "vec_id"))
    )
    nodes = index.withColumn("block", replicate_to_blocks(num_blocks))
    matches = cogroup_blocks(
        nodes, shard_queries, "dims", "shard", "block"
    ).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k, max(beam, k + 1)),
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("embedding").alias("vector"))
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return df.filter(is_valid).withColumn("dims", size("vector"))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _index_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build one shard's graph. Nodes are in seeded random order, with the most central first."""
    points, first_rows, inverse = np.unique(
        _to_matrix(rows["vector"]).astype(np.float64),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    order = np.random.default_rng(0).permutation(len(points))
    order = np.roll(
        order, -((points[order] - points.mean(axis=0)) ** 2).sum(axis=1).argmin()
    )
    edges = build_graph(
        points[order], settings.degree, settings.build_beam, settings.alpha
    )
    nodes, ids = np.unique(
        [np.argsort(order)[inverse.ravel()], rows["vec_id"].to_numpy()], axis=1
    )
    bounds = np.arange(len(points) + 1, dtype=np.int32)
    return (
        rows.select(["dims", "shard", "vector"])
        .take(first_rows[order])
        .append_column("node", pa.array(bounds[:-1]))
        .append_column(
            "vec_ids", pa.ListArray.from_arrays(np.searchsorted(nodes, bounds), ids)
        )
        .append_column(
            "edges", pa.ListArray.from_arrays(bounds * edges.shape[1], edges.ravel())
        )
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    """Return at least the ``k`` nearest ids in each beam, with ties and without self-matches."""
    if not nodes.num_rows or not queries.num_rows:
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    points = _to_matrix(nodes["vector"]).astype(np.float64)
    edges = _to_matrix(nodes["edges"])
    ids = pc.list_flatten(nodes["vec_ids"]).to_numpy()
    id_counts = pc.list_value_length(nodes["vec_ids"]).to_numpy()
    id_starts = np.cumsum(id_counts) - id_counts
    # Allow one beam slot for the query's own node, plus one for each extra node of a duplicate id.
    cutoff_index = min(k + len(ids) - len(np.unique(ids)), beam - 1)
    results = []
    for offset in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
        batch = queries.slice(offset, _QUERY_BATCH_SIZE)
        neighbours, distances = beam_search(
            points, edges, _to_matrix(batch["vector"]), beam
        )
        in_cutoff = (neighbours >= 0) & (distances <= distances[:, cutoff_index, None])
        counts = np.minimum(id_counts[neighbours[in_cutoff]], k + 1)
        query_ids = np.repeat(
            batch["vec_id"].to_numpy()[in_cutoff.nonzero()[0]], counts
        )
        vec_ids = ids[concat_ranges(id_starts[neighbours[in_cutoff]], counts)]
        scores = np.repeat(np.sqrt(distances[in_cutoff]), counts)
        results.append(
            pa.table([query_ids, vec_ids, scores], schema=_SEARCH_RESULT_SCHEMA).filter(
                query_ids != vec_ids
            )
        )
    by_pair = pa.concat_tables(results).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    return by_pair.aggregate([("score", "min")]).rename_columns({"score_min": "score"})
