"""Test SimHash grouping against a pure-Python, all-pairs reference implementation."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from dishlake.llm import queries
from dishlake.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from dishlake.sources.tables import create_literal_df
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    read_parquet_records,
    collect_sorted_tuples,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints: dict, max_distance: int = 4):
    pairs = combinations(fingerprints.items(), 2)
    return (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )


def test_sample_document_groups_match_brute_force(spark, data_dir):
    docs = read_parquet_records(data_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    groups = reference_components(fingerprints, find_near_duplicate_pairs(fingerprints))
    expected = {(n, f"{fingerprints[n]:016x}", min(groups[n])) for n in fingerprints}
    assert (
        set(collect_sorted_tuples(queries.simhash_groups(spark, data_dir))) == expected
    )


@pytest.mark.parametrize(
    ("claimed_count", "settings"),
    [
        (600, SimHashSettings()),
        (600, SimHashSettings(tile_rows=40)),
        (10**10, SimHashSettings()),
        (600, SimHashSettings(max_distance=7, pivots=1)),
    ],
    ids=["plain", "tiled", "wide bands", "far"],
)
def test_spanning_edges_preserve_components_in_chains_and_dense_cluster(
    spark, claimed_count, settings
):
    rng = random.Random(4)

    def flip_random_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    values = [rng.getrandbits(64) for _ in range(50)]
    for _ in range(300):
        values.append(flip_random_bits(rng.choice(values), rng.randint(3, 8)))
    values += [
        flip_random_bits(values[0], rng.randint(1, 6), bit_width=20) for _ in range(250)
    ]
    fingerprints = {value - 2**63: value - 2**63 for value in values}
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = reference_components(
        fingerprints,
        find_spanning_edges(fingerprints_df, claimed_count, settings).collect(),
    )
    assert actual == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, settings.max_distance)
    )


def test_handles_edge_cases(spark, scratch):
    long_text = random_text(random.Random(5), 70_000)
    rows = [
        (9, None),
        (8, ""),
        (7, " \t"),
        (1, "É One"),
        (2, "É\none"),
        (3, "é one"),
        (4, long_text),
    ]
    rows += [(5, long_text + " more"), (3, "é one"), (None, "no id"), (-1, "a b c d e")]
    docs = documents(spark, rows)
    groups = find_near_duplicate_groups(docs, scratch).collect()
    components = {9: 7, 8: 7, 2: 1, 5: 4}
    assert sorted(
        (n, fingerprint % 2**64, group_id) for n, fingerprint, group_id in groups
    ) == sorted(
        (n, reference_fingerprint(text), components.get(n, n))
        for n, text in rows
        if n is not None
    )
    deduplicated = drop_near_duplicates(docs, scratch)
    assert deduplicated.columns == docs.columns and sorted(
        index_by_id(deduplicated)
    ) == [-1, 1, 3, 4, 7]


def test_empty_table(spark, scratch):
    assert drop_near_duplicates(documents(spark, []), scratch).isEmpty()
