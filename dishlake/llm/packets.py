"""Shuffle large numbers of small integer records by batching them into a few binary rows.

One Spark row per word would take several times the size of the corpus. Instead, each group of rows
(a *node*) packs all its records for another node into one binary value. The records are
delta-encoded and byte-shuffled, so they compress to nearly their entropy.

With a large number of nodes, one packet per destination would be almost empty. Records are then
routed over several hops, each of which resolves one digit of the destination address.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from dishlake.llm.arrays import run_starts

PACKET_SCHEMA = "node long, packet binary"


@dataclass(frozen=True)
class PacketRouter:
    """Routes packets among ``nodes`` groups, each sending to at most ``fan_out`` nodes per hop."""

    nodes: int
    fan_out: int

    @property
    def hops(self) -> int:
        return max(math.ceil(math.log(self.nodes, self.fan_out)), 1)

    def pack(
        self, node: int, dest: np.ndarray, *fields: np.ndarray | int, hop: int = 0
    ) -> pa.Table:
        """Pack records of 64-bit ``fields`` from ``node`` to ``dest`` as ``PACKET_SCHEMA`` rows."""
        base = math.ceil(self.nodes ** (1 / self.hops))
        stride = base**hop
        digits = (dest // stride % base).astype(np.min_scalar_type(base))
        order = np.argsort(digits, kind="stable")
        records = np.stack(
            [np.broadcast_to(f, len(dest))[order] for f in (dest, *fields)], dtype="<i8"
        )
        starts = run_starts(digits[order])
        next_nodes = (
            node
            + (digits[order[starts]].astype(np.int64) - node // stride % base) * stride
        )
        packets = [_encode(chunk) for chunk in np.split(records, starts, axis=1)[1:]]
        return pa.table({"node": next_nodes, "packet": pa.array(packets, pa.binary())})

    def deliver(self, packets: DataFrame, field_count: int) -> GroupedData:
        """Route packets through the remaining hops and group them by destination node."""

        def make_forwarder(hop: int):
            def forward(key: tuple, received: pa.Table) -> pa.Table:
                return self.pack(
                    key[0].as_py(), *_decode(received, field_count + 1), hop=hop
                )

            return forward

        for hop in range(1, self.hops):
            packets = packets.groupBy("node").applyInArrow(
                make_forwarder(hop), PACKET_SCHEMA
            )
        return packets.groupBy("node")


def unpack(packets: pa.Table, field_count: int) -> np.ndarray:
    """Decode delivered packets into one array per field."""
    return _decode(packets, field_count + 1)[1:]


def _encode(records: np.ndarray) -> bytes:
    planes = np.diff(records, prepend=0).view(np.uint8).reshape(-1, 8).T.copy()
    return planes.size.to_bytes(8, "little") + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def _decode(packets: pa.Table, width: int) -> np.ndarray:
    payloads = packets["packet"].to_pylist()
    counts = [
        int.from_bytes(payload[:8], "little") // (8 * width) for payload in payloads
    ]
    records = np.empty((width, sum(counts)), np.int64)
    for payload, chunk in zip(
        payloads, np.split(records, np.cumsum(counts, dtype=int), axis=1)
    ):
        planes = np.frombuffer(
            pa.decompress(payload[8:], chunk.nbytes, "zstd"), np.uint8
        )
        planes.reshape(8, -1).T.copy().view("<i8").reshape(width, -1).cumsum(
            axis=1, out=chunk
        )
    return records
