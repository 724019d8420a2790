"""Tests for grouping and fuzzy matching of restaurant names. All names are fictional."""

from __future__ import annotations

from dishlake.operators.respellings import find_near_duplicate_names
from dishlake.operators.typed_names import RESTAURANT_MENTIONS, fuzzy_match_names
from dishlake.queries import names
from dishlake.schema import RESTAURANTS
from dishlake.sources.feeds import PLATFORM1_ORDERS, PLATFORM1_RATINGS
from tests.sequential.cells import trim
from tests.support import assert_same_rows, create_df, records, read_stored_records

STORED_NAMES = [
    "Burger Barn",
    "Café Doré",
    "Fish & Chips",
    "Miller's Pantry",
    "Pizza Yard 12",
    "Wok Hut",
    "Wok Hut North",
    "Wagamama",
    "Zizzi",
]
NAME_VARIANTS = {
    "CAFE  DORE": ("Café Doré", "formatting"),
    "Café-Doré!": ("Café Doré", "formatting"),
    "Fish and Chips": ("Fish & Chips", "formatting"),
    "Pantry, Millers": ("Miller's Pantry", "word_order"),
    "Miler's Pantry": ("Miller's Pantry", "typo"),
    "Miller's Pantrey": ("Miller's Pantry", "typo"),
    "Muller's Pantry": ("Miller's Pantry", "typo"),
    "Miller's Pantyr": ("Miller's Pantry", "typo"),
    "Miller's Pantry To Go": ("Miller's Pantry", "added_words"),
    "Zizi": ("Zizzi", "typo"),
    "Wagamama Express": ("Wagamama", "added_words"),
    "Burger Barn To Go Ltd": ("Burger Barn", "added_words"),
}
NON_MATCHING_NAMES = [
    "Pizza Yard 13",
    "Pizza Yard 21",
    "Miller's Pantry North",
    "Muller's Pastry",
    "Zizzi and Partners Wholesale Grocers",
    "🍜",
    "",
    None,
]


def test_near_duplicates_match_name_variants_but_not_other_branches(spark):
    def make_restaurants(restaurant_names, platform_id: int = 1) -> list[dict]:
        return [
            {
                "restaurant_id": restaurant_id,
                "platform_id": platform_id,
                "restaurant_name": name,
            }
            for restaurant_id, name in enumerate(restaurant_names)
        ]

    incoming = make_restaurants(
        [*STORED_NAMES, *NAME_VARIANTS, *NON_MATCHING_NAMES] * 2
    ) + make_restaurants(["Wok  Hut"], 2)
    matches_df = find_near_duplicate_names(
        create_df(spark, RESTAURANTS, incoming),
        create_df(spark, RESTAURANTS, make_restaurants(STORED_NAMES)),
    )
    expected = [
        {
            "new_name": new_name,
            "feed_rows": 2,
            "stored_name": stored_name,
            "match_kind": match_kind,
        }
        for new_name, (stored_name, match_kind) in NAME_VARIANTS.items()
    ]
    assert_same_rows(matches_df.select(*expected[0]), expected)


def test_near_duplicates_pair_each_new_name_with_one_stored_name(spark, data_dir):
    stored_keys = {
        (r["platform_id"], r["restaurant_name"])
        for r in read_stored_records(data_dir, RESTAURANTS)
    }
    rows = records(names.restaurant_near_duplicates(spark, data_dir))
    new_keys = {(row["platform_id"], row["new_name"]) for row in rows}
    assert len(new_keys) == len(rows) > 0 and not new_keys & stored_keys
    assert {(row["platform_id"], row["stored_name"]) for row in rows} <= stored_keys


def test_fuzzy_match_handles_multiple_errors_in_one_name(spark, scratch):
    stored_names = [*STORED_NAMES, "WOK HUT", "Brisk Ladle Quay", "Brisk Kettle Quay"]
    expected = {
        " WOK HUT\t": ("WOK HUT", "exact", 0),
        "wok-hut": ("Wok Hut", "same_words", 0),
        "Qauy, BriskLadlo": ("Brisk Ladle Quay", "same_words", 2),
        "Pantyr Milers To Go Ltd": ("Miller's Pantry", "added_words", 2),
        "Zizi " + "note " * 2_000: ("Zizzi", "added_words", 1),
        "Ketle Quay": ("Brisk Kettle Quay", "dropped_word", 1),
    }
    unmatched_names = [
        "Brisk Quay",
        "Pizza Yard 13",
        "Burger Barn North",
        "Pantry",
        "🍜",
        "",
        None,
    ]
    expected |= dict.fromkeys(unmatched_names, (None, None, None))
    inputs = [*((1, name) for name in expected), (2, "Wok Hut")] * 2
    mentions = [
        dict(zip(RESTAURANT_MENTIONS.columns, (n, *values)))
        for n, values in enumerate(inputs)
    ]
    restaurants = [
        dict(zip(RESTAURANTS.columns, (*values, 1)))
        for values in enumerate(stored_names)
    ]
    matches_df = fuzzy_match_names(
        create_df(spark, RESTAURANT_MENTIONS, mentions),
        create_df(spark, RESTAURANTS, restaurants),
        scratch,
    )
    actual_df = matches_df.orderBy("mention_id").select(
        "stored_name", "match_kind", "typos"
    )
    assert actual_df.collect() == [*expected.values(), (None, None, None)] * 2
