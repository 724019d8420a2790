"""Test secret detection under nested encodings. All credentials are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from urllib.parse import quote

from hypothesis import given, settings
from hypothesis import strategies as st

from dishlake.llm import queries, secret_scan
from dishlake.llm.secret_scan import find_secrets, detect_secrets
from tests.llm.corpus import index_by_id, documents, read_parquet_records

SECRET = 'password = "made.up.value"'
ENCODERS = {
    "url": lambda text: quote(text, safe=""),
    "unicode": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "entities": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "wrapped": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "utf16": lambda text: base64.b64encode(text.encode("utf-16-le")).decode(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: quote(zlib.compress(text.encode()), safe=""),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
}


def reference_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_documents_match_reference_patterns(spark, data_dir):
    results = index_by_id(queries.secret_spans(spark, data_dir))
    for doc in read_parquet_records(data_dir, "documents"):
        row, spans = results[doc["doc_id"]], reference_spans(doc["text"] or "")
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert (row["spans"], row["n_hex"]) == (serialized, serialized.count("hex"))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"=: 'é%4\\x\x00", "ToKen", "ſecret", "AKIA", "0123", "abcdef00"]
        )
    )
)
def test_raw_text_scan_matches_reference_patterns(parts):
    text = "".join(parts)
    assert {s[:3] for s in find_secrets(text) if s[3] == "pattern"} == set(
        reference_spans(text)
    )


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4))
def test_decodes_nested_encodings_and_maps_spans_to_source_offsets(encodings):
    blob = SECRET
    for encoding in encodings:
        blob = ENCODERS[encoding](blob)
    spans = find_secrets(f"Voilà:\nsee {blob} and more")
    assert "assign" in {span[0] for span in spans}
    assert all(11 <= start < end <= 11 + len(blob) for _, start, end, _ in spans)


def test_spans_cover_only_the_encoded_secret():
    def extract_matches(text):
        return [
            (kind, text[start:end], via) for kind, start, end, via in find_secrets(text)
        ]

    assert extract_matches("a%20b&token%253Dmade.up.1&c") == [
        ("assign", "token%253Dmade.up.1", "url>url")
    ]
    obfuscated = "to\u200bken\uff1dmade.up.1"
    assert extract_matches(f"{obfuscated}!") == [("assign", obfuscated, "unicode")]
    encoded_secret = ENCODERS["base64"]("token=made.up.1")
    encoded_text = ENCODERS["base64"]("Some text\n\n\ntoken=made.up.1 and more text")
    assert extract_matches(f"https://a.test/x/{encoded_text}") == [
        ("assign", encoded_secret, "base64")
    ]


def test_decoding_depth_is_unlimited():
    text = "token%" + "25" * 200 + "3Dmade.up.1"
    assert ("assign", 0, len(text), ">".join(["url"] * 201)) in find_secrets(text)


def test_search_terminates_on_decoding_cycle(monkeypatch):
    def swap_case(layer, _):
        yield layer.derive("swap", layer.text.swapcase(), 0, -1)

    monkeypatch.setattr(secret_scan, "unwrap", swap_case)
    assert find_secrets("akia" + "x" * 16) == [("access", 0, 20, "swap")]


def test_reports_decompression_bomb_as_opaque():
    bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 20_000_000))).decode()
    assert {span[0] for span in find_secrets(f"{SECRET} {bomb}")} == {
        "assign",
        "opaque",
    }


def test_handles_edge_cases(spark):
    long_text = "😀 " + "Ab" * 100_000 + " word" * 100_000 + " " + SECRET
    docs = documents(
        spark, [(1, None), (2, ""), (None, SECRET), (None, SECRET), (3, long_text)]
    )
    actual = [
        [span[:3] for span in row[0]]
        for row in docs.select(detect_secrets("text")).collect()
    ]
    short_text_spans = [("assign", 0, 25)]
    long_text_spans = [("assign", len(long_text) - 26, len(long_text) - 1)]
    assert actual == [[], [], short_text_spans, short_text_spans, long_text_spans]
    assert documents(spark, []).select(detect_secrets("text")).collect() == []
