"""Test graph-based approximate nearest neighbour search against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from dishlake.llm import queries
from dishlake.llm.neighbours import GraphSettings, build_index, search_index
from dishlake.llm.proximity_graph import robust_prune
from tests.llm.corpus import read_parquet_records, table

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(result, vectors: dict, query_ids) -> float:
    """Return recall@10, also asserting that neighbours are ranked by exact distance."""
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float64)
    neighbours_by_query, hits = defaultdict(list), 0
    for row in result.orderBy("rank").collect():
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, 1e-12)
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
    assert sorted(neighbours_by_query) == sorted(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        nearest = ids[
            np.lexsort((ids, np.linalg.norm(points - vectors[query_id], axis=1)))
        ]
        assert neighbours == sorted(neighbours) and len(neighbours) == 10
        hits += len(
            {*nearest[nearest != query_id][:10]} & {vec_id for _, vec_id in neighbours}
        )
    return hits / (10 * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_records(data_dir, "embeddings")
    }
    result = queries.nearest_neighbours(spark, data_dir)
    assert recall(result, vectors, [n for n in vectors if n % 100 == 0]) >= 0.95


def test_recall_across_shards_and_blocks_with_dense_cluster_and_duplicates(
    spark, scratch
):
    points = np.random.default_rng(2).normal(size=(3000, 24))
    points[:1000] = points[0] + points[:1000] / 100
    points[1000:1500] = points[1000]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(
        vectors_df, scratch, GraphSettings(shard_rows=1000, degree=16, build_beam=32)
    )
    assert index.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    result = search_index(
        index, vectors_df.filter("vec_id % 30 = 0"), beam=32, block_rows=40
    )
    assert recall(result, vectors, range(0, 3000, 30)) >= 0.95


def test_robust_prune_drops_occluded_candidate_unless_alpha_is_relaxed():
    points = np.array([[0.0, 0], [1, 0], [3, 0], [0, 4]])

    def prune(degree, alpha):
        candidates = np.array([[3, 2, 1, -1]])
        return robust_prune(points, np.array([0]), candidates, degree, alpha).tolist()

    assert prune(3, 1.2) == [[1, 3, -1]]
    assert prune(3, 2.0) == [[1, 3, 2]]


def test_handles_edge_cases_and_ties(spark, scratch):
    rows = [
        (0, [1, 0]),
        (3, [1, 1]),
        (2, [1, -1]),
        (2, [1, -1]),
        (9, [1, 0]),
        (4, [3e38, 0]),
    ]
    rows += [
        (5, None),
        (6, [0, 0]),
        (7, [1, None]),
        (8, [math.nan, 1]),
        (10, [-math.inf, 1]),
    ]
    vectors = table(
        spark, [*rows, (11, []), (12, [1, 2, 3]), (None, [1, 0])], VECTORS_SCHEMA
    )
    results = (
        search_index(build_index(vectors, scratch), vectors).orderBy("rank").collect()
    )
    assert {row.query_id for row in results} == {0, 2, 3, 4, 9} and len(results) == 20
    nearest = [(row.rank, row.vec_id) for row in results if row.query_id == 0]
    assert nearest == [(1, 9), (2, 2), (3, 3), (4, 4)]


def test_empty_table(spark, scratch):
    vectors = table(spark, [], VECTORS_SCHEMA)
    assert search_index(build_index(vectors, scratch), vectors).isEmpty()
