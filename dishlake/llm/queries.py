"""Predefined corpus jobs: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

Each job applies one operator with its default settings to a whole table and returns a compact
per-row report, with digests instead of full texts. Where the result can be expressed in DuckDB SQL,
the equivalent query follows the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    trim,
)

from dishlake.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    pii,
    secret_scan,
    sharding,
    simhash,
    substrings,
    warc,
    warc_files,
)
from dishlake.llm.spans import VIA_PATTERN, format_spans
from dishlake.llm.text import utf8_bytes, word_count
from dishlake.sources.scratch import ScratchFolder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document, with source weights cycling through 1, 2, 3."""
    scratch = ScratchFolder(spark, "source-mix")
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = scratch.keep(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    weights = mixing.assign_cyclic_weights(sizes)
    return mixing.mix_sources(sizes, weights, scratch, size=col("size")).usage()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after resharding from 6 to 8 byte-balanced shards."""
    docs = read_corpus_table(spark, data_dir, "documents")
    corpus = sharding.write_shards(
        docs, ScratchFolder(spark, "shards").new_path("corpus"), 6
    )
    return (
        sharding.reshard_evenly(corpus, 8)
        .read()
        .select(
            "doc_id",
            sharding.stored_size("text").alias("size"),
            crc32(utf8_bytes("text")).alias("text_crc32"),
            lit("bytes").alias("law"),
            "shard",
            "slot",
            lit(None).cast("int").alias("grown_shard"),
        )
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using fixed patterns and a tagger fitted to the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans = pii.detect_pii("text", pii.fit_pii_tagger(docs))
    return _build_span_report(docs, spans, ("email", "ip", "card", "phone"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the rest."""
    deduped = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = sha2(utf8_bytes(single_spaced), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) AS turn FROM windows
), judged AS (
    SELECT *, bool_or(width = 20 AND turn > 1) OVER behind AS is_removed
    FROM turns
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_language_model(docs.filter(~held_out))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        language.detect_language("text", model).alias("found"),
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document, whether in plain text or nested encodings."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        docs, secret_scan.detect_secrets("text"), ("assign", "access", "hex")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(docs, ScratchFolder(spark, "simhash"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors, ScratchFolder(spark, "neighbours"))
    return neighbours.search_index(index, vectors.filter(col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, item count and ``item:start:end`` spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    spans = sort_array(
        collect_list(struct("start", "end", col("item_id").alias("kind")))
    )
    per_doc = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("coverage").alias("coverage"),
        format_spans(spans).alias("spans"),
    )
    return (
        docs.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *per_doc.columns[1:],
        )
        .fillna({"n_items": 0, "coverage": 0.0, "spans": ""})
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives and read them back with revisits resolved."""
    scratch = ScratchFolder(spark, "warc")
    pages = read_corpus_table(spark, data_dir, "pages")
    with ScratchFolder(spark, "warc-headers") as header_scratch:
        records = warc.deduplicate(
            warc.build_response_records(pages, datetime.now(timezone.utc)),
            header_scratch,
        )
        archives = warc_files.write_archives(records, scratch.new_path("archives"))
    return warc.resolve_revisits(archives, scratch).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WARC_REVISITS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER alike, page_id) AS original
    FROM payloads
    WINDOW alike AS (PARTITION BY payload)
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM originals
"""


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of the base pattern matches, plus a list of all spans."""
    all_spans = col("found")
    base_spans = F.filter(
        all_spans, lambda span: (span.via == VIA_PATTERN) & span.kind.isin(*base_kinds)
    )

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )
