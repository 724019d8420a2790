"""Test that WARC archives round-trip exactly and revisit records reference the correct response."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from dishlake.llm import queries
from dishlake.llm.warc import (
    deduplicate,
    deduplicate_archives,
    resolve_revisits,
    build_response_records,
)
from dishlake.llm.warc_files import read_archives, write_archives
from dishlake.sources.tables import create_literal_df
from tests.llm.corpus import index_by_id, query_tuples, table, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2025, 5, 1, 12, tzinfo=timezone.utc)
# All pages are synthetic. This payload mimics WARC record delimiters and headers.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né\x00" * 40


def write_test_archives(spark, scratch, rows, output_dir, **options):
    records_df = deduplicate(
        build_response_records(table(spark, rows, PAGES_SCHEMA), NOON), scratch
    )
    return write_archives(records_df, str(output_dir), **options)


def test_sample_pages_match_sql(spark, data_dir):
    expected = query_tuples(queries.WARC_REVISITS_SQL, data_dir, "pages")
    assert collect_sorted_tuples(queries.warc_revisits(spark, data_dir)) == expected


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "empty"])
def test_pages_round_trip_with_revisits_resolved(spark, tmp_path, is_empty):
    bodies = [WARC_LIKE_PAYLOAD] * 30 + [
        "é" * 500,
        "x" * 999,
        None,
        "",
        "long " * 400_000,
    ] * 2
    rows = [
        (n - 3, f"http://a.test/{n} \r\nX: y" if n % 5 else None, body)
        for n, body in enumerate(bodies)
    ]
    rows = (
        []
        if is_empty
        else [*rows, rows[0], rows[29], (None, "http://a.test/", WARC_LIKE_PAYLOAD)]
    )
    table(spark, rows, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = max(
            n for n, _, other_html in rows if other_html == html and n is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != original_id
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_sorted_tuples(queries.warc_revisits(spark, str(tmp_path))) == sorted(
        expected, key=repr
    )


def test_revisit_is_gzip_member_with_standard_headers(spark, scratch, tmp_path):
    rows = [(1, "http://a.test/1", "a" * 1000), (2, "http://a.test/2", "a" * 1000)]
    assert (
        write_test_archives(
            spark, scratch, rows, tmp_path / "a b", archive_bytes=1
        ).count()
        == 2
    )
    headers_by_type = {}
    for archive in (tmp_path / "a b").glob("*.warc.gz"):
        raw_headers, body = zlib.decompress(archive.read_bytes(), 31).split(
            b"\r\n\r\n", 1
        )
        headers = dict(
            line.split(": ") for line in raw_headers.decode().split("\r\n")[1:]
        )
        block = body.removesuffix(b"\r\n\r\n")
        assert int(headers["Content-Length"]) == len(block)
        assert (
            base64.b32decode(headers["WARC-Block-Digest"][5:])
            == hashlib.sha1(block).digest()
        )
        assert (b"aaaa" in block) == (headers["WARC-Type"] == "response")
        headers_by_type[headers["WARC-Type"]] = headers
    revisit = headers_by_type["revisit"]
    response = headers_by_type["response"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.test/2"
    assert revisit["WARC-Refers-To-Date"] == "2025-05-01T12:00:00Z"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]


def test_merged_crawls_share_one_response_and_restore_every_payload(
    spark, scratch, tmp_path
):
    first_df = write_test_archives(
        spark,
        scratch,
        [(1, "u", WARC_LIKE_PAYLOAD), (2, "v", WARC_LIKE_PAYLOAD)],
        tmp_path / "first",
    )
    second_df = write_test_archives(
        spark,
        scratch,
        [(3, "w", WARC_LIKE_PAYLOAD), (4, "x", "own")],
        tmp_path / "second",
    )
    merged_df = deduplicate_archives(
        first_df.union(second_df), str(tmp_path / "merged")
    )
    pages = index_by_id(resolve_revisits(merged_df, scratch, payloads=True), "page_id")
    assert [pages[n]["refers_to"] for n in (1, 2, 3, 4)] == [3, 3, None, None]
    assert [pages[n]["payload"].decode() for n in (1, 2, 3, 4)] == [
        WARC_LIKE_PAYLOAD
    ] * 3 + ["own"]
    assert pages[1]["original_id"] == pages[2]["original_id"] == pages[3]["record_id"]


def test_archive_deduplication_matches_record_deduplication(spark, scratch, tmp_path):
    bodies = [WARC_LIKE_PAYLOAD, "b" * 1000, "small", None]
    rows = [(n, f"u{n}", bodies[n % 4] if n % 7 else str(n) * 1000) for n in range(40)]
    rows += [rows[4], rows[36], (None, None, WARC_LIKE_PAYLOAD)]
    records_df = build_response_records(table(spark, rows, PAGES_SCHEMA), NOON)
    crawl_df = write_archives(records_df, str(tmp_path / "crawl"), archive_bytes=2000)
    deduplicated_df = deduplicate_archives(
        crawl_df.union(crawl_df), str(tmp_path / "copy")
    )
    expected_df = deduplicate(records_df, scratch)
    assert collect_sorted_tuples(
        read_archives(deduplicated_df).select(*expected_df.columns)
    ) == collect_sorted_tuples(expected_df)
    assert deduplicate_archives(crawl_df.limit(0), str(tmp_path / "none")).isEmpty()


def test_reads_third_party_archive_and_rejects_truncated_archive(
    spark, scratch, tmp_path
):
    # Synthetic records, written once intact and once deliberately truncated.
    warc_bytes = (
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:"
        + b"ab" * 20
        + b"\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(warc_bytes)
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(warc_bytes[:-6]))

    def create_path_df(filename):
        return create_literal_df(spark, [(str(tmp_path / filename),)], "path string")

    (unresolved_revisit,) = resolve_revisits(
        create_path_df("plain.warc"), scratch
    ).collect()
    assert unresolved_revisit.payload_digest == "ab" * 20
    assert (
        unresolved_revisit.payload_bytes is None
        and unresolved_revisit.refers_to is None
    )
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_archives(create_path_df("cut.warc.gz")).collect()
