"""Word- and byte-level text helpers for Spark columns and Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, regexp_count

from dishlake.llm.arrays import run_starts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def utf8_bytes(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id as they can't be referenced."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat word array and per-text word counts."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), pc.list_value_length(words).fill_null(0).to_numpy().astype(
        np.int64
    )


def byte_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))
