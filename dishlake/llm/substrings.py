"""Exact substring deduplication using fixed-size anchor blocks.

Each text is split into *anchors*: non-overlapping blocks of half the minimum repeat length. Any
passage of the minimum length contains a full anchor, so every copy of that passage contains a
rolling window equal to the anchor.

1. **Probe.** Match all rolling windows to anchors by hash. A window that matches one is a hit.
2. **Widen.** Extend hits in both directions to the minimum repeat length. Pair each extension with
   just one earlier extension with the same hash, so a passage in ``n`` texts costs ``n`` pairs.
3. **Chain.** Merge consecutive pairs that follow the same source into maximal repeats.
4. **Verify.** Compare each repeat with its source word for word before removing it.

Texts are shuffled once, by id, into *chunks* of bounded size, and every step reuses that shuffle.
Each chunk emits each distinct hash only once, which limits skew: however common a passage is, a
task receives at most one record per chunk for it.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.frames import get_parallelism
from dishlake.llm.arrays import (
    concat_ranges,
    rolling_hashes,
    run_lengths,
    run_starts,
    scramble,
)
from dishlake.llm.packets import PACKET_SCHEMA, PacketRouter, unpack
from dishlake.llm.text import (
    WORD_PATTERN,
    select_texts_with_id,
    split_words,
    total_bytes,
)

# Probes are keyed by their node plus this many hash bits. A collision only adds a little work.
_PROBE_BITS = 30
_WORD = re.compile(f"({WORD_PATTERN})")
_SOURCE_KEYS = ["source_id", "source_start", "length"]
_REPEAT_TYPE = pa.struct(
    dict.fromkeys(("start", "end", "source_id", "source_start"), pa.int64())
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_REPEAT_TYPE),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    chunk_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the input.

    "Earlier" means under a lower ``doc_id`` or at a lower offset in the same text. Returns
    ``doc_id``, the remaining ``text`` with its formatting preserved, ``n_words``, ``n_removed``
    and ``repeats``, which lists each repeat's word range and the location of an earlier
    occurrence. Task memory is bounded at roughly 30 times ``chunk_bytes``. Neither ``chunk_bytes``
    nor ``fan_out`` affects what is removed.

    Null, empty and short texts are returned unchanged, and long texts are searched in full. Rows
    that share an id are ordered by text, so a duplicate row is handled like any other repeat.
    Rows with a null id are dropped, and empty input produces empty output.
    """
    if min_words < 2 or fan_out < 2:
        raise ValueError("min_words and fan_out must be at least 2")
    docs = select_texts_with_id(docs)
    num_nodes = max(
        math.ceil(total_bytes(docs) / chunk_bytes), get_parallelism(docs.sparkSession)
    )
    router = PacketRouter(num_nodes, fan_out)
    search = _RepeatSearch(router, min_words)

    def assign_node(id_column: str) -> Column:
        return pmod(xxhash64(id_column), lit(num_nodes))

    def group_chunks() -> GroupedData:
        return docs.withColumn("node", assign_node("doc_id")).groupBy("node")

    probes = group_chunks().applyInArrow(
        lambda key, chunk: search.probe(key, chunk), PACKET_SCHEMA
    )
    hits = router.deliver(probes, 2).applyInArrow(
        lambda key, packets: search.match(key, packets), PACKET_SCHEMA
    )
    hit_chunks = group_chunks().cogroup(router.deliver(hits, 1))
    extensions = hit_chunks.applyInArrow(
        lambda key, chunk, packets: search.widen(key, chunk, packets), PACKET_SCHEMA
    )
    pairs = router.deliver(extensions, 6).applyInArrow(
        lambda key, packets: search.pair(key, packets), PACKET_SCHEMA
    )
    repeats = router.deliver(pairs, 4).applyInArrow(
        lambda packets: search.chain(packets),
        "repeat_id long, start long, source_id long, source_start long, length long",
    )
    source_ranges = (
        repeats.select(*_SOURCE_KEYS)
        .distinct()
        .withColumn("node", assign_node("source_id"))
    )
    source_chunks = group_chunks().cogroup(source_ranges.groupBy("node"))
    sources = source_chunks.applyInArrow(
        _extract_source_words,
        "source_id long, source_start long, length long, passage string",
    )
    candidates = repeats.join(sources, _SOURCE_KEYS).withColumn(
        "node", assign_node("repeat_id")
    )
    return (
        group_chunks()
        .cogroup(candidates.groupBy("node"))
        .applyInArrow(_remove_verified_repeats, from_arrow_schema(_RESULT_SCHEMA))
    )


class _Chunk:
    """The words of a chunk's texts, concatenated in ``doc_id`` order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"].to_numpy()
        self.texts = docs["text"].combine_chunks()
        self.words, self.counts = split_words(self.texts)
        self.starts = np.cumsum(self.counts) - self.counts

    def first_word(self, ids: np.ndarray) -> np.ndarray:
        return self.starts[np.searchsorted(self.ids, ids)]

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def word_hashes(self) -> np.ndarray:
        encoded = self.words.cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def window_counts(self, width: int) -> np.ndarray:
        return np.maximum(self.counts - width + 1, 0)

    def passages(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        words = self.words.take(concat_ranges(positions, lengths)).cast(pa.string())
        word_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), words)
        return pc.binary_join(word_lists, " ")


@dataclass(frozen=True)
class _RepeatSearch:
    """The executor-side search steps. ``key`` holds the node and ``packets`` its incoming data.

    A pair is encoded as a document id and a word offset, plus the deltas from those to its
    source's id and offset. Both deltas are 0 until a source is assigned.
    """

    routing: PacketRouter
    min_words: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probe(self, key: tuple, docs: pa.Table) -> pa.Table:
        """Emit each distinct window code, flagged if it is an anchor and if it repeats locally."""
        chunk = _Chunk(docs)
        _, codes = self._window_codes(chunk, chunk.word_hashes())
        is_anchor = (
            concat_ranges(0, chunk.window_counts(self.block_words)) % self.block_words
            == 0
        )
        flagged_codes = np.sort(codes << 1 | is_anchor)
        group_starts = run_starts(flagged_codes >> 1)
        counts = run_lengths(group_starts, len(flagged_codes))
        probes = flagged_codes[group_starts + counts - 1] << 1 | (counts > 1)
        node = key[0].as_py()
        return self.routing.pack(node, probes >> (_PROBE_BITS + 2), probes, node)

    def match(self, key: tuple, packets: pa.Table) -> pa.Table:
        """Send the codes shared by an anchor and another window back to their chunks."""
        probes, senders = unpack(packets, 2)
        order = np.argsort(probes)
        probes, senders = probes[order], senders[order]
        group_starts = run_starts(probes >> 2)
        counts = run_lengths(group_starts, len(probes))
        flags = np.bitwise_or.reduceat(probes & 3, group_starts) | (counts > 1)
        is_hit = np.repeat(flags == 3, counts)
        return self.routing.pack(key[0].as_py(), senders[is_hit], probes[is_hit] >> 2)

    def widen(self, key: tuple, docs: pa.Table, packets: pa.Table) -> pa.Table:
        """Extend hits to ``min_words``, and locally pair those that repeat within the chunk."""
        chunk, node = _Chunk(docs), key[0].as_py()
        word_hashes = chunk.word_hashes()
        positions, codes = self._window_codes(chunk, word_hashes)
        is_hit = pc.is_in(codes, pa.array(unpack(packets, 1)[0])).to_numpy(False)
        hits_before = np.cumsum(
            np.bincount(positions[is_hit] + 1, minlength=len(word_hashes) + 1)
        )
        starts = concat_ranges(chunk.starts, chunk.window_counts(self.min_words))
        starts = starts[hits_before[starts + self.block_words] > hits_before[starts]]
        hashes = scramble(rolling_hashes(word_hashes, self.min_words)[starts]).view(
            np.int64
        )

        order = np.argsort(hashes, kind="stable")
        source_idx = np.arange(len(starts))
        match_idx = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        source_idx[order[match_idx + 1]] = order[match_idx]
        is_paired = source_idx != np.arange(len(starts))
        ids = chunk.ids[chunk.row_at(starts)]
        offsets = starts - chunk.first_word(ids)
        destinations = np.where(is_paired, node, hashes % self.routing.nodes)
        hashes[is_paired] = 0
        deltas = ids[source_idx] - ids, offsets[source_idx] - offsets
        return self.routing.pack(
            node, destinations, hashes, node, ids, offsets, *deltas
        )

    def pair(self, key: tuple, packets: pa.Table) -> pa.Table:
        """Pair each chunk's first occurrence of a hash with the earliest one in the corpus."""
        hashes, senders, ids, offsets, id_deltas, offset_deltas = unpack(packets, 6)
        unpaired_idx = np.flatnonzero((id_deltas == 0) & (offset_deltas == 0))
        unpaired_idx = unpaired_idx[
            np.lexsort((ids[unpaired_idx], hashes[unpaired_idx]))
        ]
        group_starts = run_starts(hashes[unpaired_idx])
        earliest_idx = np.repeat(
            unpaired_idx[group_starts], run_lengths(group_starts, len(unpaired_idx))
        )
        id_deltas[unpaired_idx] = ids[earliest_idx] - ids[unpaired_idx]
        offset_deltas[unpaired_idx] = offsets[earliest_idx] - offsets[unpaired_idx]
        is_paired = (id_deltas != 0) | (offset_deltas != 0)
        fields = (senders, ids, offsets, id_deltas, offset_deltas)
        return self.routing.pack(
            key[0].as_py(), *(field[is_paired] for field in fields)
        )

    def chain(self, packets: pa.Table) -> pa.Table:
        """Merge pairs that are consecutive in both the text and its source into one repeat."""
        pairs = unpack(packets, 4)
        ids, offsets, id_deltas, offset_deltas = pairs[
            :, np.lexsort((pairs[1], pairs[0]))
        ]
        group_starts = run_starts(
            ids, offsets - np.arange(len(ids)), id_deltas, offset_deltas
        )
        return pa.table(
            {
                "repeat_id": ids[group_starts],
                "start": offsets[group_starts],
                "source_id": ids[group_starts] + id_deltas[group_starts],
                "source_start": offsets[group_starts] + offset_deltas[group_starts],
                "length": run_lengths(group_starts, len(ids)) + self.min_words - 1,
            }
        )

    def _window_codes(
        self, chunk: _Chunk, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each block-sized window's start and hash code, whose high bits select a node."""
        positions = concat_ranges(chunk.starts, chunk.window_counts(self.block_words))
        hashes = scramble(rolling_hashes(word_hashes, self.block_words)[positions])
        return positions, (hashes % np.uint64(self.routing.nodes << _PROBE_BITS)).view(
            np.int64
        )


def _extract_source_words(docs: pa.Table, source_ranges: pa.Table) -> pa.Table:
    """Return each source range with its words in a ``passage`` column."""
    chunk = _Chunk(docs)
    ids, starts, lengths = (source_ranges[name].to_numpy() for name in _SOURCE_KEYS)
    passages = chunk.passages(chunk.first_word(ids) + starts, lengths)
    return source_ranges.select(_SOURCE_KEYS).append_column("passage", passages)


def _remove_verified_repeats(docs: pa.Table, candidates: pa.Table) -> pa.Table:
    """Remove the candidate repeats whose words exactly match their source."""
    chunk = _Chunk(docs)
    candidates = candidates.sort_by(
        [("repeat_id", "ascending"), ("start", "ascending")]
    )
    positions = (
        chunk.first_word(candidates["repeat_id"].to_numpy())
        + candidates["start"].to_numpy()
    )
    candidate_passages = chunk.passages(positions, candidates["length"].to_numpy())
    is_match = (
        pc.equal(candidates["passage"], candidate_passages).to_numpy().astype(bool)
    )
    positions = positions[is_match]
    source_ids, source_starts, lengths = (
        candidates[name].to_numpy()[is_match] for name in _SOURCE_KEYS
    )

    rows = chunk.row_at(positions)
    removal_mask = np.zeros(len(chunk.words), bool)
    removal_mask[concat_ranges(positions, lengths)] = True
    texts = chunk.texts.to_pylist()
    removed_counts = np.zeros(len(chunk.ids), np.int64)
    for row in np.unique(rows):
        row_mask = removal_mask[
            chunk.starts[row] : chunk.starts[row] + chunk.counts[row]
        ]
        texts[row], removed_counts[row] = (
            _remove_words(texts[row], row_mask),
            row_mask.sum(),
        )
    starts = positions - chunk.starts[rows]
    repeats = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(chunk.ids) + 1)),
        pa.StructArray.from_arrays(
            [starts, starts + lengths, source_ids, source_starts],
            fields=list(_REPEAT_TYPE),
        ),
    )
    return pa.table(
        [chunk.ids, texts, chunk.counts, removed_counts, repeats], schema=_RESULT_SCHEMA
    )


def _remove_words(text: str, removal_mask: np.ndarray) -> str:
    """Remove the words flagged in ``removal_mask``, along with their trailing whitespace."""
    if removal_mask.all():
        return ""
    prefix, *parts = _WORD.split(text)
    retained_ranges = np.flatnonzero(
        np.diff(removal_mask, prepend=True, append=True)
    ).reshape(-1, 2)
    return prefix + "".join(
        "".join(parts[2 * start : 2 * end]) for start, end in retained_ranges
    )
