"""Test source mixing against Sainte-Lague apportionment and iterative redistribution."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from dishlake.llm import queries
from dishlake.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources
from dishlake.sources.tables import create_literal_df
from tests.llm.corpus import (
    index_by_id,
    random_text,
    read_parquet_records,
    table,
    collect_sorted_tuples,
    split_words,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sample_documents_are_mixed_to_target_sizes(spark, data_dir):
    docs = read_parquet_records(data_dir, "documents")
    usage = index_by_id(queries.source_mix(spark, data_dir))
    sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        row = usage[doc["doc_id"]]
        assert (
            row["size"] == len(split_words(doc["text"]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sizes[doc["source"]] += row["size"]
        sampled_sizes[doc["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )
    for row in usage.values():
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert (
            abs(sampled_sizes[row["source"]] - row["target"])
            <= MixSettings().block_words
        )


def test_quotas_and_pieces_match_sainte_lague_apportionment(spark, scratch):
    rng = random.Random(1)
    sources = ["hot"] * 60 + ["b"] * 20 + ["tiny"] + [None] * 12 + ["twin"] * 20
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(200, None, "b"), (201, "", "blank"), (202, random_text(rng, 900), "hot")]
    weights = {"b": 2.0, "blank": 1.0, "hot": 0.5, "tiny": 9.0, "twin": 2.0, None: 1.0}
    settings = MixSettings(block_words=10, shards=5)
    weights_df = create_literal_df(spark, list(weights.items()), WEIGHTS_SCHEMA)
    mix = mix_sources(table(spark, rows, DOCS_SCHEMA), weights_df, scratch, settings)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, weights)
    num_blocks = int(sizes.total() / 10 + 0.5)
    allocated, quotas = Counter(), Counter()
    for shard in range(5):
        while allocated.total() < num_blocks * (shard + 1) // 5:
            next_source = max(
                weights,
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            quotas[shard, next_source] += 1
    assert (
        +Counter({(r.shard, r.source): r.blocks for r in mix.quotas.collect()})
        == quotas
    )

    usage = index_by_id(mix.usage())
    words_per_doc = Counter()
    words_per_quota = Counter()
    for piece in mix.pieces().collect():
        assert 0 <= piece.first_word <= usage[piece.doc_id]["size"] - piece.words
        words_per_doc[piece.doc_id] += piece.words
        words_per_quota[piece.shard, usage[piece.doc_id]["source"]] += piece.words
    assert words_per_doc == {
        doc_id: row["taken"] for doc_id, row in usage.items() if row["taken"]
    }
    remaining = {source: 3 * size for source, size in sizes.items()}
    for (shard, source), quota in quotas.items():
        assert words_per_quota[shard, source] == min(10 * quota, remaining[source])
        remaining[source] -= words_per_quota[shard, source]
    assert "Python" not in mix.usage()._jdf.queryExecution().executedPlan().toString()


def test_sampling_depends_on_seed_but_not_partitioning(spark, scratch):
    docs = table(spark, [(n, "a b c d", "one") for n in range(200)], DOCS_SCHEMA)

    def sample_documents(df, seed):
        settings = MixSettings(budget=0.5, block_words=8, seed=seed)
        return collect_sorted_tuples(
            mix_sources(df, assign_cyclic_weights(df), scratch, settings).documents()
        )

    baseline = sample_documents(docs, 1)
    assert len(baseline) == 100 and set(baseline) < set(collect_sorted_tuples(docs))
    assert (
        baseline
        == sample_documents(docs.repartition(7), 1)
        != sample_documents(docs, 2)
    )


@pytest.mark.parametrize("by_chars", [False, True], ids=["words", "characters"])
def test_document_counts_match_rounded_usage_with_and_without_broadcast(
    spark, scratch, by_chars
):
    rng = random.Random(6)
    sources = ["hot"] * 300 + ["b"] * 90 + ["tiny"] + [None] * 70 + ["unlisted"] * 5
    rows = [
        (n, random_text(rng, rng.randint(0, 30)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(900, None, "b"), (901, "", "blank"), (902, random_text(rng, 900), "hot")]
    rows += [(None, "a b c", "b")] * 40 + [(903, "d e", "same")] * 200
    docs = table(spark, rows, DOCS_SCHEMA)
    weights = [
        ("hot", 4.0),
        ("b", 5.0),
        ("tiny", 1.0),
        (None, 3.0),
        ("same", 1.0),
        ("blank", 1.0),
    ]
    size = length("text") if by_chars else None
    mix = mix_sources(
        docs, create_literal_df(spark, weights, WEIGHTS_SCHEMA), scratch, size=size
    )
    expected = Counter()
    for row in mix.usage().filter("taken > 0").collect():
        expected[row.doc_id] += int(row.taken / row["size"] + 0.5)
    mixed = collect_sorted_tuples(mix.documents())
    assert Counter(row[0] for row in mixed) == +expected
    assert mixed == collect_sorted_tuples(mix.documents(broadcast_bytes=0))


def test_handles_duplicate_rows_null_ids_and_unweighted_sources(spark, scratch):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c d", "x"),
        (2, "e f g h i j", "unlisted"),
    ]
    weights = create_literal_df(
        spark, [("x", 1.0), ("x", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mix = mix_sources(
        table(spark, rows, DOCS_SCHEMA), weights, scratch, MixSettings(block_words=1)
    )
    assert Counter(row.doc_id for row in mix.documents().collect()) == {1: 4, None: 2}


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "x")]], ids=["empty", "wordless"]
)
def test_handles_empty_or_blank_input(spark, scratch, rows):
    docs = table(spark, rows, DOCS_SCHEMA)
    usage = mix_sources(docs, assign_cyclic_weights(docs), scratch).usage()
    assert collect_sorted_tuples(usage.drop("source")) == [
        (row[0], 0, 0, 0.0, 0) for row in rows
    ]
