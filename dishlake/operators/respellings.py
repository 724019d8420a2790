"""Find new restaurant names that are near-duplicates of stored ones.

Exact matching treats these as different restaurants, which splits their history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    get,
    greatest,
    length,
    levenshtein,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from dishlake.frames import (
    prevent_filter_pushdown,
    skew_safe_join,
    disable_broadcast,
    repartition_across_cores,
)
from dishlake.functions.expressions import present
from dishlake.functions.spelling import (
    join_words,
    normalize_words,
    transposition_variants,
    wildcard_variants,
)
from dishlake.functions.text import trim_whitespace
from dishlake.schema import MAX_LENGTH

# Ways a new name can differ from a stored one, from highest to lowest match confidence.
MATCH_KINDS = ("formatting", "word_order", "typo", "added_words")


def find_near_duplicate_names(
    incoming: DataFrame, restaurants: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Return the best stored match for each new ``restaurant_name`` on the same platform.

    Both sides are expanded into signatures (blocking keys) that are equal only if two names differ
    by one of the ``MATCH_KINDS``. Stored names that share a signature match equally well, so only
    the oldest is kept. The join therefore matches at most one row per signature, never all pairs.

    ``similarity`` is 1 minus the edit distance divided by the longer name's length, ignoring
    formatting and word order. Matches below ``min_similarity`` are dropped; 0 keeps them all.
    """
    name_key = ["platform_id", "restaurant_name"]
    has_valid_length = length("restaurant_name").between(
        1, MAX_LENGTH["restaurant_name"]
    )
    raw_counts = incoming.groupBy(*name_key).count()
    trimmed = prevent_filter_pushdown(
        raw_counts.withColumn("restaurant_name", trim_whitespace("restaurant_name"))
    )
    name_counts = (
        trimmed.filter(has_valid_length)
        .groupBy(*name_key)
        .agg(F.sum("count").alias("feed_rows"))
    )
    unmatched = name_counts.join(disable_broadcast(restaurants), name_key, "left_anti")
    new_names = _tokenize_names(repartition_across_cores(unmatched, *name_key))
    stored_names = _tokenize_names(
        repartition_across_cores(restaurants.filter(has_valid_length), *name_key)
    )

    prefixes = skew_safe_join(
        _generate_prefixes(new_names),
        disable_broadcast(find_branch_suffixes(stored_names)),
        "added",
        "left_anti",
    )
    probes = (
        _generate_signatures(
            new_names, typo=transposition_variants("letters"), added_words=lit(None)
        )
        .unionByName(
            prefixes.drop("added").withColumn(
                "kind", lit(_match_kind_rank("added_words"))
            )
        )
        .withColumnRenamed("restaurant_name", "new_name")
    )
    signature_index = (
        _generate_signatures(
            stored_names, typo=array("letters"), added_words=array(join_words("words"))
        )
        .groupBy("platform_id", "kind", "signature")
        .agg(
            F.min("restaurant_id").alias("restaurant_id"),
            min_by("letters", "restaurant_id").alias("stored_letters"),
        )
    )
    letter_columns = ("letters", "stored_letters")
    edit_distance = when(col("kind") == _match_kind_rank("word_order"), 0).otherwise(
        levenshtein(*letter_columns)
    )
    best_matches = (
        skew_safe_join(
            probes,
            disable_broadcast(signature_index),
            ["platform_id", "kind", "signature"],
        )
        .withColumn("distance", edit_distance / greatest(*map(length, letter_columns)))
        .filter(1 - col("distance") >= min_similarity)
        .groupBy("platform_id", "new_name", "feed_rows")
        .agg(F.min(struct("kind", "distance", "restaurant_id")).alias("best"))
        .select("platform_id", "new_name", "feed_rows", "best.*")
    )
    return best_matches.join(
        disable_broadcast(restaurants.drop("platform_id")), "restaurant_id"
    ).select(
        "platform_id",
        "new_name",
        "feed_rows",
        "restaurant_id",
        col("restaurant_name").alias("stored_name"),
        get(lit(list(MATCH_KINDS)), col("kind")).alias("match_kind"),
        (1 - col("distance")).alias("similarity"),
    )


def _match_kind_rank(kind: str) -> int:
    return MATCH_KINDS.index(kind)


def _tokenize_names(names: DataFrame) -> DataFrame:
    """Add ``words`` and ``letters`` columns with case, accents and punctuation normalized away."""
    with_words = names.withColumn("words", normalize_words("restaurant_name"))
    with_letters = prevent_filter_pushdown(
        with_words.withColumn("letters", array_join("words", ""))
    )
    return with_letters.filter(col("letters") != "")


def _generate_signatures(
    names: DataFrame, typo: Column, added_words: Column
) -> DataFrame:
    """Explode names into one row per name, ``kind`` and ``signature``.

    ``typo`` and ``added_words`` supply the signatures that differ between the two join sides.
    """
    typo_signatures = concat(wildcard_variants("letters"), typo)
    signatures_by_kind = {
        "formatting": array("letters"),
        "word_order": array(join_words(sort_array("words"))),
        "typo": typo_signatures,
        "added_words": added_words,
    }
    exploded_kinds = posexplode(
        array(*(signatures_by_kind[kind] for kind in MATCH_KINDS))
    ).alias("kind", "listed")
    signatures = names.select("*", exploded_kinds).withColumn(
        "signature", explode("listed")
    )
    return signatures.filter(present("signature")).drop("listed")


def _generate_prefixes(names: DataFrame) -> DataFrame:
    """Split each name at every word boundary into a prefix (``signature``) and suffix (``added``)."""
    prefix_length = col("kept")
    return (
        names.filter(size("words") > 1)
        .withColumn("kept", explode(sequence(lit(1), size("words") - 1)))
        .withColumn("signature", join_words(F.slice("words", 1, prefix_length)))
        .withColumn(
            "added", join_words(F.slice("words", prefix_length + 1, size("words")))
        )
        .drop("kept")
    )


def find_branch_suffixes(stored_names: DataFrame) -> DataFrame:
    """Return the suffixes that extend one stored name's ``words`` into another stored name.

    A name that adds one of these suffixes is a different branch, not a duplicate.
    """
    full_names = stored_names.select(
        "platform_id", join_words("words").alias("signature")
    ).distinct()
    branches = _generate_prefixes(stored_names).join(
        disable_broadcast(full_names), full_names.columns, "left_semi"
    )
    return branches.select("added").distinct()
