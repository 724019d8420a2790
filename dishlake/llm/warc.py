"""Deduplicate web archives with revisit records, and resolve revisits to their originals.

Record DataFrames follow ``warc_files.RECORD_SCHEMA``. Only headers are shuffled by payload digest,
and each digest's original is selected by an aggregation. This avoids skew: even a payload shared
by a third of all pages costs only one row per task.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
    when,
)

from dishlake.frames import skew_safe_join
from dishlake.llm.text import utf8_bytes
from dishlake.llm.warc_files import (
    RECORD_SCHEMA,
    read_archives_with_updates,
    read_archives,
    write_archives,
)
from dishlake.sources.scratch import ScratchFolder

# Below this size, a revisit record's extra headers would outweigh the compressed payload it saves.
MIN_REVISIT_BYTES = 1000
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record from each row's ``page_id``, ``url`` and ``html``.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and a null id stays
    null. Rows that match on all three columns get the same record id. Other columns are ignored.
    """
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        lit(warc_date).alias("date"),
        lit("response").alias("record_type"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("payload_digest", sha1("payload"))
    null_columns = {
        f"original_{name}": lit(None).cast("string") for name in ("id", "url", "date")
    }
    http_head = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload")).cast(
        "binary"
    )
    responses = records.withColumns(
        {"record_id": _record_id(), "http_head": http_head, **null_columns}
    )
    return responses.select(*RECORD_SCHEMA.names)


def deduplicate(
    records: DataFrame, scratch: ScratchFolder, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Keep one response per payload and convert its duplicates to revisit records.

    The response with the highest ``page_id`` is the original; nulls rank lowest, and ties go to
    the highest record id. Exact copies of that record also remain responses. The others become
    revisits of it with new record ids, and existing revisits of the payload are updated to refer
    to it, so no revisit refers to another revisit. Payloads under ``min_bytes`` and revisits whose
    original is not in the input are left unchanged. Empty input produces empty output.
    """
    records = records.select(*RECORD_SCHEMA.names)
    headers = records.filter(
        _is_dedup_candidate(octet_length("payload"), min_bytes)
    ).select("record_type", "record_id", "payload_digest", "page_id", "url", "date")
    join_keys = ["record_id", "payload_digest"]
    duplicates = (
        _find_duplicate_payloads(scratch.keep(headers, "headers"))
        .select(*join_keys, "original")
        .distinct()
    )
    # Materialize so the planner knows the size and, if small, broadcasts it to avoid shuffling payloads.
    duplicates = scratch.keep(duplicates, "revisits")
    is_unchanged = col("original").isNull()
    updates = _revisit_header()
    return (
        records.join(duplicates, join_keys, "left")
        .withColumns(
            {
                name: when(is_unchanged, col(name)).otherwise(updates[name])
                for name in updates
            }
        )
        .select(*RECORD_SCHEMA.names)
    )


def deduplicate_archives(
    archives: DataFrame, output_dir: str, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Write deduplicated copies of the archives in ``path`` to a new folder and return their paths.

    Applies the same rules as ``deduplicate``. Payloads are never shuffled, regardless of the
    number of revisits: the new revisit headers are sent to the task that copies their archive.
    """
    with ScratchFolder(archives.sparkSession, "warc") as scratch:
        headers = read_archives(archives, payloads=False)
        headers = headers.filter(_is_dedup_candidate(col("stored_bytes"), min_bytes))
        revisits = _find_duplicate_payloads(
            scratch.keep(headers, "headers")
        ).withColumns(_revisit_header())
        return write_archives(
            read_archives_with_updates(archives, revisits), output_dir
        )


def resolve_revisits(
    archives: DataFrame, scratch: ScratchFolder, payloads: bool = False
) -> DataFrame:
    """Read archives once, and join each revisit to the response that holds its payload.

    Adds ``payload_bytes``, the length of the full payload, and ``refers_to``, the ``page_id`` of a
    revisit's original. If ``payloads`` is true, each revisit's ``payload`` is also restored. When
    several responses share a digest, the one with the highest page id is used; when none matches,
    all three columns are null.
    """
    records = scratch.keep(read_archives(archives, payloads), "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    originals = (
        responses.join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.max(struct("page_id", "stored_bytes", "payload")).alias("original"))
    )
    resolved = skew_safe_join(
        revisits, originals, "payload_digest", "left"
    ).withColumns(
        {
            "payload": col("original.payload"),
            "payload_bytes": col("original.stored_bytes"),
            "refers_to": col("original.page_id"),
        }
    )
    responses_with_size = responses.withColumn("payload_bytes", col("stored_bytes"))
    return responses_with_size.unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def _is_dedup_candidate(payload_bytes: Column, min_bytes: int) -> Column:
    return (col("record_type") != "response") | (payload_bytes >= min_bytes)


def _find_duplicate_payloads(headers: DataFrame) -> DataFrame:
    """Return headers whose payload is retained in another record, adding that as ``original``."""
    originals = (
        headers.filter("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.max(struct("page_id", "record_id", "url", "date")).alias("original"))
    )
    joined = skew_safe_join(headers, originals, "payload_digest")
    return joined.filter("record_id != original.record_id")


def _revisit_header() -> dict[str, Column]:
    """Return the column updates that convert a record to a revisit of its ``original``."""
    return {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", "original.record_id"),
        "original_id": col("original.record_id"),
        "original_url": col("original.url"),
        "original_date": col("original.date"),
        "payload": lit(None).cast("binary"),
    }


def _record_id(*extra_columns: str) -> Column:
    """Build a deterministic name-based UUID, so that task retries produce the same record id."""
    column_names = ("page_id", "url", "date", "payload_digest", *extra_columns)
    parts = [col(name).cast("string") for name in column_names]
    digest = md5(to_json(array(*parts)))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
