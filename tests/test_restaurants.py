"""Tests that restaurant entity resolution matches the sequential reference for any slice size."""

from __future__ import annotations

import logging
import random
from itertools import product

import pytest

from dishlake.operators.components import connected_components
from dishlake.operators.identity.replay import SLICE_ROWS, MentionReplayer
from dishlake.operators.identity.resolver import RestaurantResolver
from dishlake.schema import RESTAURANTS
from dishlake.sources.tables import create_literal_df
from tests.sequential.warehouse import Restaurants
from tests.support import assert_same_rows, create_df, records

MENTION_SCHEMA = (
    "seq bigint, platform_id bigint, restaurant_name string, external_id string"
)

# Each case is (mentions, expected restaurant index per mention, expected final restaurants).
# A two-character token is a name followed by an external ID, where "-" means null.
RESOLUTION_CASES = [
    ("A- AX", [0, 0], {"AX"}),
    ("AX A-", [0, 0], {"AX"}),
    ("AX BX", [0, 0], {"BX"}),
    ("AX BX A-", [0, 0, 1], {"BX", "A-"}),
    ("AX AY BX", [0, 0, 1], {"AY", "BX"}),
    ("A- a-", [0, 1], {"A-", "a-"}),
    ("AX BY BX", [0, 1, None], {"AX", "BY"}),
    ("AX BY BX CY BX", [0, 1, None, 1, 0], {"BX", "CY"}),
]


def resolve(spark, scratch, mentions, stored=(), slice_rows=SLICE_ROWS):
    mentions_df = create_literal_df(
        spark,
        [(seq, *mention) for seq, mention in enumerate(mentions, 1)],
        MENTION_SCHEMA,
    )
    stored = create_df(spark, RESTAURANTS, stored)
    resolution = RestaurantResolver(stored, scratch, slice_rows).resolve(
        mentions_df.repartition(3)
    )
    return resolution.assignments, resolution.merged(stored)


def assert_matches_sequential(
    spark, scratch, mentions, stored=(), slice_rows=SLICE_ROWS
):
    reference = Restaurants(stored)
    id_by_index = dict(enumerate(reference.stored_ids))
    expected_assignments = []
    for seq, mention in enumerate(mentions, 1):
        action, index = reference.resolve(*mention)
        if action == "inserted":
            id_by_index[index] = max(reference.stored_ids, default=0) + seq
        expected_assignments.append(
            {"seq": seq, "action": action, "restaurant_id": id_by_index.get(index)}
        )

    assignments_df, merged_df = resolve(spark, scratch, mentions, stored, slice_rows)
    assert_same_rows(assignments_df, expected_assignments)
    expected_restaurants = [
        {"restaurant_id": id_, **reference.describe(index)}
        for index, id_ in id_by_index.items()
    ]
    assert_same_rows(merged_df.drop("created_at"), expected_restaurants)


def test_resolves_example_mention_sequences(spark, scratch):
    mentions = [
        (platform_id, name, external_id.strip("-") or None)
        for platform_id, (history, _, _) in enumerate(RESOLUTION_CASES)
        for name, external_id in history.split()
    ]
    assignments_df, merged_df = resolve(spark, scratch, mentions)
    assigned_ids = [
        row["restaurant_id"] for row in records(assignments_df.orderBy("seq"))
    ]
    restaurants = records(merged_df.orderBy("restaurant_id"))
    for platform_id, (_, expected_indexes, expected_restaurants) in enumerate(
        RESOLUTION_CASES
    ):
        platform_rows = [
            row for row in restaurants if row["platform_id"] == platform_id
        ]
        assert {
            row["restaurant_name"] + (row["external_id"] or "-")
            for row in platform_rows
        } == expected_restaurants
        actual_ids = [
            id_
            for id_, mention in zip(assigned_ids, mentions)
            if mention[0] == platform_id
        ]
        assert actual_ids == [
            None if i is None else platform_rows[i]["restaurant_id"]
            for i in expected_indexes
        ]


@pytest.mark.parametrize("slice_rows", [SLICE_ROWS, 20])
def test_random_conflicting_mentions_match_sequential(spark, scratch, slice_rows):
    choice = random.Random(slice_rows).choice
    platforms = range(30)
    external_ids = [None, None, *"pqrstuvw"]
    stored_keys = product(platforms, zip("ABCXYZ", ["p", "p", None, "p", "q", "q"]))
    stored = [
        {
            "restaurant_id": 10 * n,
            "platform_id": platform_id,
            "restaurant_name": name,
            "external_id": external_id,
        }
        for n, (platform_id, (name, external_id)) in enumerate(stored_keys)
    ]
    mentions = [
        (choice(platforms), choice("ABCDEFGHIJKLMN"), choice(external_ids))
        for _ in range(2_000)
    ]
    assert_matches_sequential(spark, scratch, mentions, stored, slice_rows)


def test_stored_restaurants_with_duplicate_external_id_are_updated_in_order(
    spark, scratch
):
    stored = [
        {
            "restaurant_id": n,
            "platform_id": 1,
            "restaurant_name": f"old {n}",
            "external_id": "n/a",
        }
        for n in range(50)
    ]
    mentions = [
        (1, f"new {n}", external_id)
        for n in range(40)
        for external_id in ("n/a", str(n))
    ]
    assert_matches_sequential(spark, scratch, mentions, stored, slice_rows=50)


def test_hot_key_with_two_spellings_converges_within_three_passes(
    spark, scratch, caplog
):
    choice = random.Random(0).choice
    mentions = [(1, choice(["Cafe", "Café"]), "busy") for _ in range(4_000)]
    with caplog.at_level(logging.INFO, "dishlake.operators.identity.replay"):
        assert_matches_sequential(spark, scratch, mentions, slice_rows=100)
    assert 1 <= len(caplog.records) <= 3


@pytest.mark.parametrize("slices", [12, 24])
def test_placeholder_id_averages_at_most_three_replays_per_slice(
    spark, scratch, caplog, slices
):
    rng = random.Random(slices)
    stall_numbers = [rng.randrange(60) for _ in range(50 * slices - 1)]
    mentions = [
        (1, f"Stall {n}", rng.choice(["n/a", str(n), str(n)])) for n in stall_numbers
    ]
    with caplog.at_level(logging.INFO, "dishlake.operators.identity.replay"):
        assert_matches_sequential(spark, scratch, mentions, slice_rows=50)
    assert (
        slices < slices + sum(record.args[0] for record in caplog.records) <= 3 * slices
    )


def test_replays_only_first_of_consecutive_duplicate_mentions(
    spark, scratch, monkeypatch
):
    replayed_counts = []
    original_replay = MentionReplayer._replayed

    def count_and_replay(replayer, run_starts_df, *args):
        replayed_counts.append(run_starts_df.count())
        return original_replay(replayer, run_starts_df, *args)

    monkeypatch.setattr(MentionReplayer, "_replayed", count_and_replay)
    before = [(1, "Old", "x"), (1, "A", "y")]
    after = [(1, "New", "x"), (1, "A", "z")]
    assert_matches_sequential(spark, scratch, before * 500 + after * 500)
    assert replayed_counts == [4]


def test_no_mentions(spark, scratch):
    assert_matches_sequential(spark, scratch, [])


@pytest.mark.parametrize("task_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_pair(spark, scratch, task_edges):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(200)]
    star = [("star hub", f"star {n}") for n in range(200)]
    edges = [
        *chain,
        *star,
        ("pair a", "pair b"),
        ("pair b", "pair a"),
        ("pair a", "pair a"),
    ]
    edges_df = create_literal_df(spark, edges, "left string, right string")
    labelled_nodes = records(connected_components(edges_df, scratch, task_edges))
    assert sorted(row["node"] for row in labelled_nodes) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({row["label"] for row in labelled_nodes}) == 3
    assert all(row["node"][:4] == row["label"][:4] for row in labelled_nodes)
