"""Test redaction of detected PII and secret spans. All addresses and credentials are fake."""

from __future__ import annotations

import base64

from pyspark.sql.functions import col, concat, size, when

from dishlake.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from dishlake.llm.secret_scan import detect_secrets
from dishlake.llm.spans import redact_spans, spans_column
from tests.llm.corpus import documents


def scanner_columns(text_col):
    return spans_column(text_col, find_pattern_spans, PATTERN_KINDS), detect_secrets(
        text_col
    )


def test_redacts_spans_and_preserves_surrounding_text(spark):
    encoded_secret = base64.b64encode(b"token=made.up.1").decode()
    expected = {
        None: None,
        "": "",
        "nothing\there ": "nothing\there ",
        "😀 ann@mail.test, é 10.0.0.1": "😀 [EMAIL], é [IP]",
        f"see {encoded_secret} now": "see [ASSIGN] now",
        f"secret={'0a' * 20}!": "[ASSIGN]!",
        "password=made.up.ann@mail.test!": "[ASSIGN]!",
        "to ann@mail.test " * 20_000: "to [EMAIL] " * 20_000,
    }
    docs = documents(spark, [(None, text) for text in expected] * 2)
    result = docs.select(
        "text", redact_spans("text", *scanner_columns("text"))
    ).collect()
    assert len(result) == 2 * len(expected) and dict(result) == expected


def test_null_spans_do_not_suppress_other_scanners(spark):
    scanned = documents(spark, [(1, "token=made.up.1")]).withColumn(
        "found", detect_secrets("text")
    )
    null_spans = when(col("doc_id") < 0, col("found"))
    assert (
        scanned.select(redact_spans("text", null_spans, "found")).first()[0]
        == "[ASSIGN]"
    )
    assert scanned.limit(0).select(redact_spans("text", "found")).collect() == []


def test_rescanning_redacted_sample_documents_finds_no_spans(spark, scratch, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    redacted = docs.select(
        "text", redact_spans("text", *scanner_columns("text")).alias("clean")
    )
    changed, count = scratch.keep_counted(redacted.filter("clean != text"), "changed")
    assert (
        count and changed.filter(size(concat(*scanner_columns("clean"))) > 0).isEmpty()
    )
