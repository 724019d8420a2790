"""Find and drop documents that contain benchmark passages, including lightly edited ones.

Matching ignores case, punctuation and whitespace. If the benchmark's measured size fits in one
task, it is broadcast and the corpus is scanned without a shuffle. Otherwise it is split into
task-sized parts, and every part is cogrouped with every corpus chunk. Both strategies give the same
result. An index is much larger than its items, so each task indexes one shard of them at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, size, struct
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.llm.blocks import cogroup_blocks, replicate_to_blocks, hash_to_block
from dishlake.llm.qgram_filter import MatchSettings, QgramIndex
from dishlake.llm.text import byte_slices, select_texts_with_id, total_bytes
from dishlake.sources.scratch import ScratchFolder

PART_BYTES = 64 << 20
# An index uses about 50 bytes of memory per byte of indexed text.
INDEX_BYTES = 4 << 20
_CHUNK_BYTES = 64 << 20
_SLICE_BYTES = 1 << 18
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "item_id", "start", "end", "edits", "window", "windows"), pa.int64()
    )
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    index_bytes: int = INDEX_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` with at least one matching window.

    ``start`` and ``end`` are code point offsets spanning the matches, accurate to within their edit
    distance. ``edits`` is the minimum edit distance of any window, and ``coverage`` is the fraction
    of the item's windows that matched. Each task loads ``part_bytes`` of items and indexes
    ``index_bytes`` at a time; neither setting affects the result.

    Null and empty texts on either side never match, and long texts are searched in full. Items
    with identical text are all reported. Duplicate rows count once. Documents with a null ID are
    skipped, while items with a null ID are reported under a null ``item_id``. If either input is
    empty, the result is empty. Columns other than the IDs and ``text`` are ignored.
    """
    docs = select_texts_with_id(docs)
    items_df = benchmark.select(col("item_id").cast("long"), "text")
    items_df = items_df.where(length("text") >= settings.min_chars)
    num_parts = math.ceil(total_bytes(items_df) / part_bytes)
    schema = from_arrow_schema(_MATCH_SCHEMA)
    find_matches = partial(_find_matches, settings=settings, index_bytes=index_bytes)
    if num_parts <= 1:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items_df.toArrow())
        matches_df = docs.mapInArrow(
            lambda batches: find_matches(batches, broadcast_items.value), schema
        )
    else:
        num_chunks = max(math.ceil(total_bytes(docs) / _CHUNK_BYTES), 1)
        docs = docs.withColumns(
            {
                "chunk": hash_to_block(num_chunks, "doc_id"),
                "part": replicate_to_blocks(num_parts),
            }
        )
        items_df = items_df.withColumns(
            {
                "chunk": replicate_to_blocks(num_chunks),
                "part": hash_to_block(num_parts, "item_id", "text"),
            }
        )

        def search_chunk(chunk: pa.Table, part: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                find_matches(chunk.to_batches(), part), _MATCH_SCHEMA
            )

        matches_df = cogroup_blocks(docs, items_df, "chunk", "part").applyInArrow(
            search_chunk, schema
        )
    return matches_df.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
        (size(collect_set("window")) / F.max("windows")).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: ScratchFolder,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop rows whose ``doc_id`` is contaminated. Rows with a null ID are dropped unchecked."""
    matches_df = find_contamination(docs, benchmark, settings)
    # Materialize the IDs so the planner knows their size and can broadcast them if they are small,
    # which avoids shuffling the texts.
    contaminated_ids_df = scratch.keep(matches_df.select("doc_id").distinct(), "leaked")
    keyed_df = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    return keyed_df.join(contaminated_ids_df, "doc_id", "left_anti").select("row.*")


def _find_matches(
    batches: Iterable[pa.RecordBatch],
    items: pa.Table,
    settings: MatchSettings,
    index_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield matches, streaming batches for a single index shard or buffering chunks for several."""
    shards = [items[row_slice] for row_slice in byte_slices(items["text"], index_bytes)]
    for chunk in _chunk_batches(batches) if len(shards) > 1 else [batches]:
        for shard in shards or [items]:
            yield from _find_section_matches(chunk, shard, settings)


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        num_bytes += batch.nbytes
        if num_bytes >= _CHUNK_BYTES:
            yield chunk
            chunk, num_bytes = [], 0
    if chunk:
        yield chunk


def _find_section_matches(
    batches: Iterable[pa.RecordBatch], items: pa.Table, settings: MatchSettings
) -> Iterator[pa.RecordBatch]:
    index = QgramIndex(items["text"].to_pylist(), settings)
    item_ids = items["item_id"].combine_chunks()
    for batch in batches:
        for row_slice in byte_slices(batch["text"], _SLICE_BYTES):
            doc_ids = batch["doc_id"][row_slice]
            texts = batch["text"][row_slice].to_pylist()
            for doc_indices, starts, ends, item_indices, windows, edits in index.search(
                texts
            ):
                metrics = [
                    starts,
                    ends,
                    edits,
                    windows,
                    index.window_counts[item_indices],
                ]
                columns = [
                    doc_ids.take(doc_indices),
                    item_ids.take(item_indices),
                    *metrics,
                ]
                yield pa.record_batch(columns, schema=_MATCH_SCHEMA)
