"""A robust-pruned directed graph over the vectors of one shard (Subramanya et al., 2019).

Points are inserted in batches. A greedy search of the current graph finds candidate neighbours for
each point, pruning keeps those in diverse directions, and each selected neighbour gets a back edge.
Adjacency lists are rows of point indices, padded with -1. All distances in this module are squared.
"""

from __future__ import annotations

import numpy as np

from dishlake.llm.arrays import concat_ranges, run_lengths, run_starts

# Searches start from the first N points so that they don't get stuck in one dense cluster.
_ENTRY_POINTS = 16
_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 64


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph with at most ``degree`` pruned edges per point.

    Points must be distinct and in random order. An extra edge links each point to the next in a
    ring, so that every point is reachable.
    """
    num_points = len(points)
    # Adjacency lists may exceed the degree by 50% before they are pruned again.
    edges = np.full((num_points, degree + degree // 2 + 1), -1, np.int32)
    inserted = 1
    while inserted < num_points:
        batch = np.arange(
            inserted, min(inserted + min(1 + inserted // 8, _BATCH_SIZE), num_points)
        )
        candidates, _ = beam_search(points[:inserted], edges, points[batch], beam_width)
        edges[batch, :degree] = robust_prune(points, batch, candidates, degree, alpha)
        _add_back_edges(points, edges, batch, degree, alpha)
        inserted += len(batch)
    overfull = np.flatnonzero(edges[:, degree] >= 0)
    edges[overfull, :degree] = robust_prune(
        points, overfull, edges[overfull], degree, alpha
    )
    ring = (np.arange(num_points, dtype=np.int32)[:, None] + 1) % num_points
    has_ring_edge = (edges[:, :degree] == ring).any(axis=1, keepdims=True)
    return np.hstack([edges[:, :degree], np.where(has_ring_edge, -1, ring)])


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` nearest visited points and their distances, nearest first.

    Each query repeatedly expands the nearest unexpanded point in its beam until none remain.
    """
    beam = np.full((len(queries), beam_width), -1, np.int32)
    distances = np.full(beam.shape, np.inf)
    unexpanded = np.zeros(beam.shape, bool)
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, -1] = True
    active = np.arange(len(queries))
    frontier = np.tile(
        np.arange(min(_ENTRY_POINTS, len(points)), dtype=np.int32), (len(active), 1)
    )
    while len(active):
        is_new = ~visited[active[:, None], frontier]
        query_indices = active[is_new.nonzero()[0]]
        new_nodes = frontier[is_new]
        visited[query_indices, new_nodes] = True
        new_distances = np.full(frontier.shape, np.inf)
        new_distances[is_new] = _squared_norm(
            points[new_nodes] - queries[query_indices]
        )

        nearest = np.hstack([distances[active], new_distances]).argsort(
            axis=1, kind="stable"
        )[:, :beam_width]
        for state, update in (
            (beam, frontier),
            (distances, new_distances),
            (unexpanded, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], update]), nearest, axis=1
            )
        active = active[unexpanded[active].any(axis=1)]
        best = unexpanded[active].argmax(axis=1)
        unexpanded[active, best] = False
        frontier = edges[beam[active, best]]
    return beam, distances


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is pruned if a selected neighbour is ``alpha`` times closer to it than the node is.
    Candidates closer to the node than to any selected neighbour take priority, which preserves
    long-range edges.
    """
    selected = np.full((len(nodes), degree), -1, np.int32)
    for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
        batch = slice(start, start + _PRUNE_BATCH_SIZE)
        pool = candidates[batch][:, (candidates[batch] >= 0).any(axis=0)]
        offsets = points[pool] - points[nodes[batch], None]
        node_dist = _squared_norm(offsets)
        rows = np.arange(len(pool))
        available = pool >= 0
        selected_dist = np.full(pool.shape, np.inf)
        for slot in range(degree):
            available &= alpha**2 * selected_dist > node_dist
            diverse = available & (selected_dist > node_dist)
            eligible = np.where(diverse.any(axis=1, keepdims=True), diverse, available)
            best = np.where(eligible, node_dist, np.inf).argmin(axis=1)
            selected[batch, slot] = np.where(eligible[rows, best], pool[rows, best], -1)
            available[rows, best] = False
            dots = (offsets @ offsets[rows, best, :, None])[:, :, 0]
            selected_dist = np.minimum(
                selected_dist, node_dist + node_dist[rows, best, None] - 2 * dots
            )
    return selected


def _add_back_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, degree: int, alpha: float
) -> None:
    sources, slots = (edges[batch] >= 0).nonzero()
    targets = edges[batch[sources], slots]
    order = np.argsort(targets, kind="stable")
    starts = run_starts(targets[order])
    nodes = targets[order[starts]]
    num_added = run_lengths(starts, len(order))
    num_existing = (edges[nodes] >= 0).sum(axis=1)
    capacity = edges.shape[1]

    adjacency = np.pad(
        edges[nodes], ((0, 0), (0, num_added.max(initial=0))), constant_values=-1
    )
    adjacency[
        np.repeat(np.arange(len(nodes)), num_added),
        concat_ranges(num_existing, num_added),
    ] = batch[sources[order]]
    overfull = num_existing + num_added > capacity
    pruned = robust_prune(points, nodes[overfull], adjacency[overfull], degree, alpha)
    adjacency[overfull] = -1
    adjacency[overfull, :degree] = pruned
    edges[nodes] = adjacency[:, :capacity]


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
