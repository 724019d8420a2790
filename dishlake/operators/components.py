"""Compute connected components, for example of restaurant names that share external ids.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash, so even
a long chain shrinks by a constant factor. Iterations use only aggregations and joins, so no single
task has to collect all the neighbours of a high-degree node.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from dishlake.frames import skew_safe_join
from dishlake.sources.scratch import ScratchFolder

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At or below this edge count, a single union-find task is faster than another contraction.
MAX_EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame,
    scratch: ScratchFolder,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each ``node`` in the ``left`` and ``right`` columns with its component ``label``.

    Nodes must be strings or longs. Each component is labelled with one of its own nodes.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    edges, edge_count = scratch.keep_counted(_normalize_edges(edges), "edges")
    contractions = []
    while edge_count > max_edges_per_task:
        leaders = scratch.keep(
            _select_leaders(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(leaders)
        edges, edge_count = scratch.keep_counted(
            _contract_edges(edges, leaders), "edges"
        )

    labels = edges.groupBy().applyInArrow(
        _union_find, f"node {node_type}, label {node_type}"
    )
    for leaders in reversed(contractions):
        final_labels = labels.toDF("label", "final")
        joined = leaders.join(final_labels, "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return labels


def label_aliases(
    links: DataFrame,
    scratch: ScratchFolder,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Label ``node`` values connected through shared ``link`` values, omitting isolated nodes.

    Nodes that share a link are connected to the smallest of them rather than pairwise, so the
    edge count never exceeds the input row count.
    """
    hubs = links.groupBy("link").agg(F.min("node").alias("right"))
    edges = skew_safe_join(links, hubs, "link").select(
        col("node").alias("left"), "right"
    )
    return connected_components(edges, scratch, max_edges_per_task)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    )
    return edges.filter(col("left") != col("right")).select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("draw"),
                col(endpoint).alias("label"),
            )
            for endpoint in ("left", "right")
        )
    )
    candidates = edges.select(
        explode(array("left", "right")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("left", "right"):
        labelled = edges.join(leaders.toDF(endpoint, "label"), endpoint)
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    return _normalize_edges(edges)


def _union_find(edges: pa.Table) -> pa.Table:
    parents: dict[str | int, str | int] = {}

    def find_root(node: str | int) -> str | int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for left, right in zip(edges["left"].to_pylist(), edges["right"].to_pylist()):
        parents[find_root(left)] = find_root(right)
    return pa.table(
        {"node": list(parents), "label": [find_root(node) for node in parents]}
    )
