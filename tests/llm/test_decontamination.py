"""Test the q-gram filter against brute-force alignment. All texts and edits are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from dishlake.llm import decontamination, qgram_filter, queries
from dishlake.llm.decontamination import drop_contaminated, find_contamination
from dishlake.llm.qgram_filter import MatchSettings, QgramIndex
from dishlake.session import override_settings
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    read_parquet_records,
    table,
    collect_sorted_tuples,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern: str, text: str) -> int:
    characters = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        next_costs = np.minimum(
            costs[:-1] + (characters != pattern_char), costs[1:] + 1
        )
        costs = np.append(costs[0] + 1, next_costs)
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [500_000, 50])
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(11)

    def random_letters(max_length):
        return "".join(rng.choices("abcd", k=rng.randint(1, max_length)))

    items = [random_letters(40) + random_letters(40) for _ in range(9)] + ["ab" * 20]
    texts = [
        random_letters(30)
        + apply_random_edits(
            rng, item[rng.randrange(4) :] + "dddddddd", rng.randrange(8)
        )
        + random_letters(9)
        for item in items * 8
    ]
    expected = {}
    for n, item in enumerate(items):
        last_start = max(len(item) - 30, 0)
        windows = [
            item[start : start + 30] for start in (*range(0, last_start, 7), last_start)
        ]
        for row, text in enumerate(texts if len(item) >= 20 else []):
            min_distance = min(min_edit_distance(window, text) for window in windows)
            if min_distance <= len(windows[0]) // 10:
                expected[row, n] = min_distance

    actual = {}
    index = QgramIndex(items, MatchSettings(window=30, stride=7, q=5, min_chars=20))
    for rows, _, _, matched_items, _, edits in index.search(texts):
        for key, distance in zip(zip(rows, matched_items), edits):
            actual[key] = min(actual.get(key, distance), distance)
    assert actual == expected and set(expected.values()) == {0, 1, 2, 3}


def test_flags_only_sample_documents_with_benchmark_passages(spark, data_dir):
    items = [
        item["text"].lower() for item in read_parquet_records(data_dir, "benchmark")
    ]
    results = index_by_id(queries.benchmark_leaks(spark, data_dir))
    for doc in read_parquet_records(data_dir, "documents"):
        text, row = (doc["text"] or "").lower(), results[doc["doc_id"]]
        if any(item in text for item in items):
            assert row["contaminated"] and row["coverage"] == 1
        elif row["contaminated"]:
            assert any(
                item[n : n + 40] in text
                for item in items
                for n in range(len(item) - 40)
            )
    assert any(row["contaminated"] for row in results.values())


def test_handles_edge_cases_with_single_and_partitioned_index(spark, scratch):
    rng = random.Random(12)
    item = random_text(rng, 40)
    other_item = random_text(rng, 30)
    long_text = random_text(rng, 60_000)
    items = [
        (1, item),
        (2, item),
        (None, other_item),
        (3, None),
        (4, "yes"),
        (5, "?" * 50),
    ]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, item[:40]),
        (5, item[40:80]),
        (None, item),
    ]
    rows += [
        (6, f"😀 {long_text} {item}"),
        (7, item.title().replace(" ", "!!\n")),
        (8, item[50:140]),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (9, apply_random_edits(rng, item, 12)),
            (10, other_item),
            (10, other_item),
        ],
    )

    leaks = collect_sorted_tuples(find_contamination(docs, benchmark))
    expected = {(10, None), *((n, m) for n in range(6, 10) for m in (1, 2))}
    assert {leak[:2] for leak in leaks} == expected
    assert (6, 1, len(long_text) + 3, len(long_text) + 3 + len(item), 0, 1.0) in leaks
    assert (
        collect_sorted_tuples(
            find_contamination(docs, benchmark, index_bytes=200, part_bytes=400)
        )
        == leaks
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs, benchmark, scratch)
    ) == collect_sorted_tuples(docs.filter("doc_id < 6"))
    assert find_contamination(docs, table(spark, [], ITEMS_SCHEMA)).isEmpty()
    assert drop_contaminated(documents(spark, []), benchmark, scratch).isEmpty()


def test_multi_index_benchmark_does_not_shuffle_texts(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "_CHUNK_BYTES", 1000)
    rng = random.Random(15)
    items = [(n, random_text(rng, 20)) for n in range(12)]
    rows = [
        (n, f"{random_text(rng, 30)} {items[n % 12][1] if n % 5 else ''}")
        for n in range(60)
    ]
    leaks = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), index_bytes=300
    )
    leaks.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        actual = {
            (leak.doc_id, leak.item_id, leak.coverage) for leak in leaks.collect()
        }
    assert actual == {(n, n % 12, 1) for n in range(60) if n % 5}


def test_rejects_settings_that_allow_false_negatives():
    with pytest.raises(ValueError, match="lower q"):
        MatchSettings(error_rate=0.2)
