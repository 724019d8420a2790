"""Test the corpus pipeline end to end, and each stage on edge-case input."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, table, collect_sorted_tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Random texts in two synthetic languages.
_RNG = random.Random(13)
BENCHMARK_ITEM = random_text(_RNG, 30, "aeiklmnop")
CLEAN_DOCS = [
    (n, random_text(_RNG, 120, alphabet), lang, "big" if n < 30 else "small", None)
    for n, (lang, alphabet) in enumerate(
        [("aa", "aeiklmnop"), ("bb", "aeirstuvw")] * 20
    )
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_chained_stages_produce_expected_rows_on_edge_cases(spark, scratch, folder):
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (50, None, None, None, None),
        (51, "", "aa", "big", 0),
    ]
    rows += [(52, CLEAN_DOCS[1][1].upper(), None, None, 1), (None, *CLEAN_DOCS[2][1:])]
    rows += [
        (
            53,
            f"{random_text(random.Random(14), 20_000, 'aeiklmnop')} {BENCHMARK_ITEM}",
            "aa",
            "big",
            2,
        )
    ]
    docs, id_counts = table(spark, rows, DOCS_SCHEMA), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = scratch.keep(stage(spark, docs, folder), name)
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    clean_ids = Counter(range(40))
    assert id_counts["language_id"] == clean_ids + Counter([0, 52, 53, None])
    assert id_counts["simhash_near_dedup"] == clean_ids + Counter([53])
    assert id_counts["benchmark_decontamination"] == clean_ids
    assert sum(id_counts["source_mixing"][n] for n in range(30)) == 13
    assert sum(id_counts["source_mixing"][n] for n in range(30, 40)) == 27
    assert id_counts["sharding"] == id_counts["source_mixing"]
    assert {row.shard for row in docs.collect()} == set(range(8))


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.identify_languages, [3, 3, 4, None, 5]),
        (corpus_pipeline.deduplicate, [1, 3, 5]),
        (corpus_pipeline.decontaminate, [1, 2, 3, 3, 4]),
        (corpus_pipeline.mix_corpus, [3, 3, 4, None, 5]),
        (corpus_pipeline.shard, [1, 2, 3, 3, 4, None, 5]),
    ],
)
def test_stage_handles_edge_cases_in_isolation(spark, folder, stage, kept_ids):
    long_text = (
        f"{random_text(random.Random(14), 20_000, 'aeiklmnop')} {BENCHMARK_ITEM}"
    )
    rows = [
        (1, None, None, None, None),
        (2, "", "aa", "big", 0),
        (None, *CLEAN_DOCS[2][1:]),
    ]
    rows += [(doc_id, *CLEAN_DOCS[0][1:]) for doc_id in (3, 3, 4)]
    docs = table(spark, [*rows, (5, long_text, None, "big", None)], DOCS_SCHEMA)
    result = collect_sorted_tuples(stage(spark, docs, folder).drop("shard", "slot"))
    assert Counter(row[0] for row in result) == Counter(kept_ids)
    assert set(result) <= set(collect_sorted_tuples(docs))


def test_pipeline_handles_empty_corpus(spark, folder):
    docs = table(spark, [], DOCS_SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard", "slot"] and result.isEmpty()
