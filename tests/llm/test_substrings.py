"""Test substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random

import pytest

from dishlake.llm import queries, substrings
from dishlake.llm.substrings import remove_duplicate_substrings
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    query_tuples,
    read_parquet_records,
    collect_sorted_tuples,
    split_words,
)


def reference_dedup_substrings(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0], row[1] or "")):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        yield doc_id, len(words), len(removed_positions), [
            w for i, w in enumerate(words) if i not in removed_positions
        ]


def collect_results(result_df):
    return sorted(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text))
        for r in result_df.collect()
    )


def test_sample_documents_match_brute_force_and_sql(spark, data_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_records(data_dir, "documents")
    ]
    expected = {
        (*id_and_counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *id_and_counts, remaining_words in reference_dedup_substrings(rows, 20)
    }
    assert (
        set(collect_sorted_tuples(queries.repeated_passages(spark, data_dir)))
        == expected
    )
    assert (
        set(query_tuples(queries.REPEATED_PASSAGES_SQL, data_dir, "documents"))
        == expected
    )


@pytest.mark.parametrize(
    ("width", "options"),
    [(20, {}), (7, {"chunk_bytes": 1500, "fan_out": 3})],
    ids=["one hop", "several hops"],
)
def test_removes_overlapping_duplicates_at_every_alignment(spark, width, options):
    rng = random.Random(6)
    passages = [rng.choices("abc", k=45) for _ in range(3)]
    rows = []
    for doc_id in rng.sample(range(-(2**61), 2**61), 120):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(25)
            words += rng.choices("abc", k=rng.randrange(12))
            words += rng.choice(passages)[
                start : start + rng.randint(width - 2, width + 9)
            ]
        rows.append((doc_id, " ".join(words)))
    result_df = remove_duplicate_substrings(documents(spark, rows), width, **options)
    assert collect_results(result_df) == sorted(reference_dedup_substrings(rows, width))


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(7)
    long_text = random_text(rng, 60_000)
    duplicate_text = random_text(rng, 25)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "short"),
        (5, "short"),
        (6, "la " * 5000),
    ]
    rows += [
        (7, long_text),
        (8, f"new {long_text[-900:]}"),
        (9, duplicate_text),
        (9, duplicate_text),
        (9, None),
    ]
    rows += [
        (10, duplicate_text.replace(" ", "\x0b\t")),
        (11, duplicate_text.replace(" ", "\xa0", 12)),
    ]
    result_df = remove_duplicate_substrings(
        documents(spark, [*rows, (None, duplicate_text)])
    )
    assert collect_results(result_df) == sorted(reference_dedup_substrings(rows, 20))


def test_preserves_whitespace_and_reports_duplicate_source(spark):
    docs_df = documents(
        spark, [(1, "x a b c d e"), (2, " Title\n\na b\tc d e\nThe  end.\n")]
    )
    rows_by_id = index_by_id(remove_duplicate_substrings(docs_df, min_words=3))
    assert rows_by_id[2]["text"] == " Title\n\nThe  end.\n"
    assert rows_by_id[2]["repeats"] == [
        {"start": 1, "end": 6, "source_id": 1, "source_start": 1}
    ]


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    monkeypatch.setattr(substrings, "scramble", lambda hashes: hashes * 0)
    docs_df = documents(spark, [(1, "a b c d e"), (2, "f g h i j")])
    assert [
        row.n_removed
        for row in remove_duplicate_substrings(docs_df, min_words=3).collect()
    ] == [0, 0]


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
