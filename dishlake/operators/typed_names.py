"""Fuzzy-match manually entered names to stored restaurants.

These names often contain several errors, so matching runs in two steps. Each word is first
spell-corrected against the vocabulary of all stored names. The corrected words are then looked up
regardless of order. Both steps join on keys with one stored match each, never on pairs of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from dishlake.frames import skew_safe_join, disable_broadcast, repartition_across_cores
from dishlake.functions.spelling import (
    join_words,
    normalize_words,
    transposition_variants,
    wildcard_variants,
)
from dishlake.functions.text import trim_whitespace
from dishlake.operators.respellings import find_branch_suffixes
from dishlake.schema import MAX_LENGTH, define_table
from dishlake.sources.scratch import ScratchFolder

RESTAURANT_MENTIONS = define_table(
    "restaurant_mentions",
    mention_id="bigint",
    platform_id="bigint",
    restaurant="string",
)
# Ordered from highest to lowest match confidence.
MATCH_KINDS = ("exact", "same_words", "added_words", "dropped_word")

_NAME_KEY_COLUMNS = ["platform_id", "restaurant_name"]
_MAX_NAME_LENGTH = MAX_LENGTH["restaurant_name"]


def fuzzy_match_names(
    mentions: DataFrame, restaurants: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add each mention's ``restaurant_id`` and ``stored_name`` on its platform, null if unmatched.

    ``typos`` counts the corrected words, and ``match_kind`` describes the remaining difference.
    Extra trailing words are allowed unless they are a branch suffix. One word may be missing if
    most remain and the match is unambiguous. The oldest of stored names with the same words is used.
    """
    mentions = mentions.withColumn("restaurant_name", trim_whitespace("restaurant"))
    input_names, stored_names = (
        scratch.keep(
            names.withColumn("words", normalize_words("restaurant_name")), "words"
        )
        for names in (
            repartition_across_cores(
                mentions.select(*_NAME_KEY_COLUMNS).distinct(), *_NAME_KEY_COLUMNS
            ),
            restaurants,
        )
    )
    corrected_names = scratch.keep(
        _correct_typos(input_names, stored_names), "corrected"
    )
    restaurant_index = disable_broadcast(_build_restaurant_index(stored_names))
    candidates = skew_safe_join(
        _build_probe_keys(corrected_names, stored_names),
        restaurant_index,
        ["platform_id", "key"],
    )
    kind_rank = (
        when(col("is_short"), MATCH_KINDS.index("dropped_word"))
        .when(col("added") != "", MATCH_KINDS.index("added_words"))
        .otherwise(MATCH_KINDS.index("same_words"))
    )
    fuzzy_matches = candidates.filter("added = '' OR NOT is_short").select(
        *_NAME_KEY_COLUMNS,
        kind_rank.alias("kind"),
        length("added").alias("surplus"),
        "restaurant_id",
        "typos",
    )
    exact_matches = stored_names.selectExpr(
        *_NAME_KEY_COLUMNS, "0 AS kind", "0 AS surplus", "restaurant_id", "0 AS typos"
    )
    best_matches = (
        exact_matches.unionByName(fuzzy_matches)
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(F.min(struct("kind", "surplus", "restaurant_id", "typos")).alias("best"))
        .select(*_NAME_KEY_COLUMNS, "best.*")
        .join(
            stored_names.selectExpr("restaurant_id", "restaurant_name AS stored_name"),
            "restaurant_id",
        )
    )
    match_kind = get(lit(list(MATCH_KINDS)), col("kind")).alias("match_kind")
    return skew_safe_join(mentions, best_matches, _NAME_KEY_COLUMNS, "left").select(
        *RESTAURANT_MENTIONS.columns,
        "restaurant_id",
        "stored_name",
        match_kind,
        "typos",
    )


def _correct_typos(input_names: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Spell-correct each input name's ``words`` against stored names, and count its ``typos``."""
    tokens = input_names.select(
        *_NAME_KEY_COLUMNS, posexplode("words").alias("place", "word")
    )
    corrections = _find_word_corrections(tokens.select("word").distinct(), stored_names)
    corrected_token = struct("place", coalesce("meant", array("word")).alias("words"))
    return (
        skew_safe_join(tokens, corrections, "word", "left")
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(
            flatten(sort_array(collect_list(corrected_token))["words"]).alias("words"),
            count_if("is_typo").alias("typos"),
        )
    )


def _find_word_corrections(words: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Map each ``word`` to a stored word or concatenated bigram (``meant``) within one edit.

    Exact matches take priority, followed by the most frequent candidate.
    """
    unigrams = transform("words", lambda word: array(word))
    bigrams = transform("words", lambda _, i: F.slice("words", i + 1, 2))
    vocabulary = (
        stored_names.select(explode(array_union(unigrams, bigrams)).alias("meant"))
        .groupBy("meant")
        .agg((-count("*")).alias("rarity"))
        .withColumn("spelt", array_join("meant", ""))
    )

    def explode_keys(column_name: str, *extra_variants: Column) -> Column:
        return explode(
            concat(array(column_name), wildcard_variants(column_name), *extra_variants)
        ).alias("key")

    most_frequent_by_key = (
        vocabulary.select(
            explode_keys("spelt"), struct("rarity", "meant", "spelt").alias("known")
        )
        .groupBy("key")
        .agg(F.min("known").alias("known"))
    )
    matchable_words = words.filter(length("word") <= _MAX_NAME_LENGTH + 1)
    probes = matchable_words.select(
        "word", explode_keys("word", transposition_variants("word"))
    )
    correction = struct((col("word") != col("known.spelt")).alias("is_typo"), "known")
    return (
        skew_safe_join(probes, disable_broadcast(most_frequent_by_key), "key")
        .groupBy("word")
        .agg(F.min(correction).alias("reading"))
        .select("word", "reading.is_typo", "reading.known.meant")
    )


def _build_probe_keys(corrected_names: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Build a join ``key`` for each prefix that could be a stored name, with its ``added`` suffix."""
    prefix_length = col("kept")
    word_count = size("words")
    prefixes = corrected_names.withColumn(
        "kept", explode(sequence(lit(1), least(word_count, lit(_MAX_NAME_LENGTH))))
    ).select(
        *_NAME_KEY_COLUMNS,
        "typos",
        join_words(sort_array(F.slice("words", 1, prefix_length))).alias("key"),
        join_words(F.slice("words", prefix_length + 1, word_count)).alias("added"),
    )
    return skew_safe_join(
        prefixes,
        disable_broadcast(find_branch_suffixes(stored_names)),
        "added",
        "left_anti",
    )


def _build_restaurant_index(stored_names: DataFrame) -> DataFrame:
    """Build a lookup table with one restaurant per platform and ``key``.

    A key is the name's sorted words, with one word omitted if ``is_short`` is true.
    """
    sorted_words = sort_array("words")
    omitted_position = col("left_out")
    positions = sequence(lit(0), when(size("words") > 2, size("words")).otherwise(0))
    key = join_words(
        F.filter(sorted_words, lambda _, i: i + 1 != omitted_position)
    ).alias("key")
    return (
        stored_names.withColumn("left_out", explode(positions))
        .groupBy("platform_id", key)
        .agg(
            F.min(
                struct((omitted_position > 0).alias("is_short"), "restaurant_id")
            ).alias("answer"),
            (F.min(sorted_words) == F.max(sorted_words)).alias("is_unambiguous"),
        )
        .filter("is_unambiguous OR NOT answer.is_short")
        .select("platform_id", "key", "answer.*")
    )
