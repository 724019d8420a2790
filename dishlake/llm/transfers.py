"""Plan shard rebalancing as a minimum-cost flow problem with two nodes per shard."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise

Arc = tuple[Hashable, Hashable]


def allocate_capacities(total: int, shares: Sequence[float]) -> list[int]:
    """Split ``total`` into integer capacities proportional to ``shares``."""
    if not shares or min(shares) < 0 or not sum(shares):
        raise ValueError(f"shares must not be negative or all zero: {shares}")
    bounds = list(accumulate(map(Fraction, shares), initial=0))
    return [
        high * total // bounds[-1] - low * total // bounds[-1]
        for low, high in pairwise(bounds)
    ]


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
) -> dict[tuple[int, int], int]:
    """Return byte counts by (old shard, new shard), minimizing the bytes moved between shards.

    Data that stays in its shard has zero cost. Every move is routed through the hub node of the
    shard's zone, and cross-zone moves also pass through a backbone node, so ties are broken in
    favour of the least cross-zone traffic.
    """
    total = sum(sizes.values())
    if total > sum(capacities):
        raise ValueError(f"{total} bytes don't fit capacities of {sum(capacities)}")
    zones = zones or {}
    arcs: dict[Arc, tuple[int, int]] = {}
    for shard in sorted({*sizes, *range(len(capacities))}):
        old = ("old", shard)
        new = ("new", shard)
        hub = ("hub", zones.get(shard))
        arcs["source", old] = (sizes.get(shard, 0), 0)
        arcs[new, "sink"] = (capacities[shard] if shard < len(capacities) else 0, 0)
        arcs[old, new] = (total, 0)
        for hop in ((old, hub), (hub, new), (hub, "backbone"), ("backbone", hub)):
            arcs[hop] = (total, 1)
    return _decompose_flow(min_cost_flow(arcs, "source", "sink"))


def min_cost_flow(
    arcs: Mapping[Arc, tuple[int, int]], source: Hashable, sink: Hashable
) -> dict[Arc, int]:
    """Compute the min-cost max flow over (capacity, cost) arcs by successive shortest paths."""
    flow = dict.fromkeys(arcs, 0)
    adjacency = defaultdict(list)
    for arc in arcs:
        adjacency[arc[0]].append((arc[1], arc, 1))
        adjacency[arc[1]].append((arc[0], arc, -1))

    def residual_capacity(arc: Arc, direction: int) -> int:
        return arcs[arc][0] - flow[arc] if direction > 0 else flow[arc]

    while True:
        distance = {source: 0}
        predecessors = {}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for neighbour, arc, direction in adjacency[node]:
                cost = distance[node] + direction * arcs[arc][1]
                if cost < distance.get(neighbour, math.inf) and residual_capacity(
                    arc, direction
                ):
                    distance[neighbour], predecessors[neighbour] = cost, (
                        node,
                        arc,
                        direction,
                    )
                    queue.append(neighbour)
        if sink not in distance:
            return flow
        path, node = [], sink
        while node != source:
            node, arc, direction = predecessors[node]
            path.append((arc, direction))
        bottleneck = min(residual_capacity(*step) for step in path)
        for arc, direction in path:
            flow[arc] += direction * bottleneck


def _decompose_flow(flow: Mapping[Arc, int]) -> dict[tuple[int, int], int]:
    """Decompose the flow into paths and sum their amounts by (old shard, new shard)."""
    outflows: dict[Hashable, dict] = defaultdict(dict)
    for (tail, head), amount in flow.items():
        if amount:
            outflows[tail][head] = amount
    transfers: dict[tuple[int, int], int] = defaultdict(int)
    while outflows["source"]:
        path = ["source"]
        while path[-1] != "sink":
            path.append(next(iter(outflows[path[-1]])))
        amount = min(outflows[tail][head] for tail, head in pairwise(path))
        for tail, head in pairwise(path):
            outflows[tail][head] -= amount
            if not outflows[tail][head]:
                del outflows[tail][head]
        transfers[path[1][1], path[-2][1]] += amount
    return dict(transfers)
