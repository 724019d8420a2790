"""Compute the rows that an incoming batch inserts into or updates in a table.

Incoming rows have ``seq``, their load order, and every stored column except the id and
``created_at``. They are deduplicated by key before any join, with map-side aggregation, so a hot
key shuffles only one row per task. Stored rows keep their id and ``created_at``; a new row's id is
``id_base`` plus the ``seq`` of its first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, max_by, min_by, struct, when

from dishlake.functions.times import utc_now
from dishlake.schema import ORDER_KEY, RATING_KEY
from dishlake.sources.scratch import ScratchFolder

# Rating columns that a later row for the same order may update.
UPDATABLE_RATING_COLUMNS = ("rating_value", "review_comment")


def get_latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    order_by: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return each key's latest ``value_columns`` by ``order_by``, plus any ``extra_aggs``.

    All values come from the same row, including nulls.
    """
    latest_values = max_by(struct(*value_columns), order_by).alias("last")
    return (
        df.groupBy(*key_columns)
        .agg(latest_values, *extra_aggs)
        .select("*", "last.*")
        .drop("last")
    )


def upsert_rows(
    stored_df: DataFrame, incoming_df: DataFrame, key_columns: list[str], id_base: int
) -> DataFrame:
    """Return the upserted rows, taking all values from the latest incoming row for each key.

    The first column of ``stored_df`` must be the id.
    """
    id_column = stored_df.columns[0]
    value_columns = _value_columns(stored_df, *key_columns)
    latest_df = get_latest_per_key(
        incoming_df, key_columns, value_columns, "seq", F.min("seq").alias("seq")
    )
    identities_df = stored_df.select(
        *key_columns, struct(id_column, "created_at").alias("identity")
    )
    new_identity = struct(
        *(col.alias(name) for name, col in _new_row_columns(id_column, id_base).items())
    )
    return (
        latest_df.join(identities_df, key_columns, "left")
        .withColumn("identity", coalesce("identity", new_identity))
        .select(*key_columns, *value_columns, "identity.*")
        .select(*stored_df.columns)
    )


def upsert_orders(
    stored_df: DataFrame, incoming_df: DataFrame, id_base: int
) -> DataFrame:
    """Upsert orders with last-write-wins semantics, even over a row with a later order time."""
    return upsert_rows(stored_df, incoming_df, ORDER_KEY, id_base)


def upsert_ratings(
    stored_df: DataFrame, incoming_df: DataFrame, id_base: int, scratch: ScratchFolder
) -> DataFrame:
    """Upsert ratings, keeping the first restaurant and date and the latest score and comment.

    Null keys never match, so a rating without an order id is always inserted. Such rows bypass the
    joins, where they would all be shuffled to one task.
    """
    has_key = F.col("platform_order_id").isNotNull() & F.col("rating_type").isNotNull()
    immutable_columns = _value_columns(
        stored_df, *RATING_KEY, *UPDATABLE_RATING_COLUMNS
    )
    deduplicated_df = incoming_df.groupBy(
        *RATING_KEY, when(~has_key, F.col("seq")).alias("alone")
    ).agg(
        min_by(struct("seq", *immutable_columns), "seq").alias("first"),
        max_by(struct(*UPDATABLE_RATING_COLUMNS), "seq").alias("last"),
    )
    ratings_df = scratch.keep(deduplicated_df, "ratings")
    updates_df = (
        stored_df.drop(*UPDATABLE_RATING_COLUMNS)
        .join(ratings_df, RATING_KEY)
        .select("*", "last.*")
    )
    existing_keys_df = stored_df.filter(has_key).select(*RATING_KEY).distinct()
    inserts_df = (
        ratings_df.filter(has_key)
        .join(existing_keys_df, RATING_KEY, "left_anti")
        .unionByName(ratings_df.filter(~has_key))
        .select(*RATING_KEY, "first.*", "last.*")
        .withColumns(_new_row_columns("rating_id", id_base))
    )
    return updates_df.select(*stored_df.columns).union(
        inserts_df.select(*stored_df.columns)
    )


def apply_upserts(stored_df: DataFrame, upserted_df: DataFrame) -> DataFrame:
    """Return the full table after an upsert, for callers that don't store it in a warehouse."""
    return stored_df.join(upserted_df, stored_df.columns[0], "left_anti").unionByName(
        upserted_df
    )


def _value_columns(stored_df: DataFrame, *excluded: str) -> list[str]:
    return [
        name for name in stored_df.columns[1:] if name not in (*excluded, "created_at")
    ]


def _new_row_columns(id_column: str, id_base: int) -> dict[str, Column]:
    return {id_column: F.col("seq").cast("bigint") + id_base, "created_at": utc_now()}
