"""Group near-duplicate documents by SimHash, using pivot distance tables to prune candidate pairs.

Two fingerprints match if their Hamming distance is small. By the triangle inequality, they then
have nearly the same distance to any third fingerprint. Each fingerprint therefore gets a table row
of distances to fixed pivots. Pairs whose rows differ too much in any coordinate are pruned, and the
remaining candidates are verified by exact Hamming distance.

A pivot table prunes pairs but cannot distribute them across a cluster. For that, the bits are split
into more bands than the maximum distance, so matching fingerprints agree on some bands and share a
*cell* (hash bucket) keyed by those bands' values. An oversized cell is salted into tiles, and each
pair of tiles becomes its own cell. No match is missed, identical fingerprints are searched once,
and each task returns only a spanning forest of its edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from dishlake.frames import skew_safe_join, get_parallelism
from dishlake.llm.arrays import scramble
from dishlake.llm.text import select_texts_with_id, utf8_bytes
from dishlake.operators.components import connected_components
from dishlake.sources.scratch import ScratchFolder

_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_MEAN_CELL_ROWS = 256
_MAX_BAND_CHOICES = 500
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``pivots`` and ``tile_rows`` affect performance only, not the result."""

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 16
    tile_rows: int = 4096

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < 64:
            raise ValueError("max_distance must be from 0 to 63 bits")
        if min(self.shingle_words, self.pivots, self.tile_rows) < 1:
            raise ValueError(f"SimHash needs positive settings, not {self}")


def simhash_fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash: the bitwise majority of the XXH64 hashes of the text's shingles.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    scratch: ScratchFolder,
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id`` (its group's lowest id).

    Grouping is transitive. Null, empty and blank texts have fingerprint 0 and are matched like any
    other. Texts are hashed in full, regardless of length. Duplicate rows are preserved, rows with a
    null id are dropped, and an empty table produces an empty result.
    """
    fingerprints = select_texts_with_id(docs).select(
        "doc_id",
        simhash_fingerprint("text", settings.shingle_words).alias("fingerprint"),
    )
    fingerprints = scratch.keep(fingerprints, "fingerprints")
    distinct, count = scratch.keep_counted(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    edges = find_spanning_edges(distinct.select("fingerprint"), count, settings)
    labels = connected_components(edges, scratch).toDF("fingerprint", "label")
    labelled = distinct.join(labels, "fingerprint", "left")
    labelled = scratch.keep(
        labelled.withColumn("label", coalesce("label", "fingerprint")), "labelled"
    )
    min_ids = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = skew_safe_join(labelled, min_ids, "label").select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchFolder,
    settings: SimHashSettings = SimHashSettings(),
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by keeping the text that sorts last. Rows with a null id are dropped.
    """
    groups = find_near_duplicate_groups(docs, scratch, settings)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    return rows.withColumn("place", row_num).filter("place = 1").select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, count: int, settings: SimHashSettings
) -> DataFrame:
    """Return ``left``, ``right`` edges spanning the match graph of ``count`` distinct fingerprints.

    The edges produce the same connected components as the full set of matching pairs.
    """
    fingerprint = col("fingerprint")
    masks = _band_masks(count, settings.max_distance)
    mask_array = lit(masks).cast("array<long>")
    cells = transform(
        mask_array, lambda mask: xxhash64(mask, fingerprint.bitwiseAND(mask))
    )
    members = fingerprints.select(fingerprint, explode(cells).alias("cell"))
    skewed_cells = (
        members.groupBy("cell")
        .agg(ceil(F.count("*") / settings.tile_rows).alias("tiles"))
        .filter("tiles > 1")
    )
    tile_count = coalesce("tiles", lit(1))
    tile = pmod(xxhash64(fingerprint), tile_count)
    other_tile = col("other")
    cell = xxhash64("cell", least(tile, other_tile), greatest(tile, other_tile))
    # Regular cells are small, so they are batched together; each tile pair is searched separately.
    batch_count = max(
        get_parallelism(fingerprints.sparkSession),
        math.ceil(count * len(masks) / _ROWS_PER_TASK),
    )
    batch_key = when(tile_count > 1, cell).otherwise(pmod(cell, lit(batch_count)))

    def search_batch(batch: pa.Table) -> pa.Table:
        return _search_cells(
            batch["fingerprint"].to_numpy(), batch["cell"].to_numpy(), settings
        )

    return (
        skew_safe_join(members, skewed_cells, "cell", "left")
        .withColumn("other", explode(sequence(lit(0), tile_count - 1)))
        .select(fingerprint, cell.alias("cell"), batch_key.alias("bundle"))
        .repartition(get_parallelism(fingerprints.sparkSession), "bundle")
        .groupBy("bundle")
        .applyInArrow(search_batch, "left long, right long")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _band_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two matching fingerprints are equal under at least one.

    Each mask omits ``max_distance`` bands. More bands produce more masks but wider ones, so this
    uses the fewest bands that keep cells small for ``count`` random fingerprints.
    """
    bands = max_distance + 1
    while (
        count > _MEAN_CELL_ROWS * 2 ** (64 * (bands - max_distance) / bands)
        and math.comb(bands + 1, max_distance) <= _MAX_BAND_CHOICES
    ):
        bands += 1
    band_bits = [
        sum(1 << bit for bit in range(band, 64, bands)) for band in range(bands)
    ]
    masks = [sum(subset) for subset in combinations(band_bits, bands - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _search_cells(
    fingerprints: np.ndarray, cells: np.ndarray, settings: SimHashSettings
) -> pa.Table:
    """Return edges linking each fingerprint to the smallest one connected to it in these cells.

    Rows are sorted by cell and first pivot distance. Each row is compared with later rows at
    increasing offsets, until its cell ends or the first pivot distance alone rules out the rest.
    """
    max_distance = settings.max_distance
    pivots = scramble(np.arange(1, settings.pivots + 1))
    pivot_dists = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ pivots
    ).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], cells))
    fingerprints = fingerprints[order]
    cells = cells[order]
    pivot_dists = pivot_dists[order]
    bits = fingerprints.view(np.uint64)
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))

    rows, offset = np.arange(len(fingerprints)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(fingerprints)]
        in_range = pivot_dists[rows + offset, 0] - pivot_dists[rows, 0] <= max_distance
        rows = rows[in_range & (cells[rows + offset] == cells[rows])]
        unmerged = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
        candidates = unmerged[
            np.abs(pivot_dists[unmerged] - pivot_dists[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"left": values[roots[non_roots]], "right": values[non_roots]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the lowest node in its component."""
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
