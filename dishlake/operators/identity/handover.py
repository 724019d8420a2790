"""Compute the initial restaurant state for each slice of a replay.

A restaurant has two lookup keys (the ``handle`` column): its name and its external id. Each slice
receives only the restaurants that match its own lookup keys, with the changes from earlier slices
applied.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    last,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from dishlake.functions.expressions import present
from dishlake.operators.identity import NAME_KEY_COLUMNS, RESTAURANT_COLUMNS
from dishlake.operators.identity.runs import slice_index_in_lane
from dishlake.sources.scratch import ScratchFolder

_LOOKUP_KEY_COLUMNS = ["platform_id", "is_name", "handle"]


class SliceStatePropagator:
    """Propagates restaurant state across the slices of ``mentions``, starting from ``stored``."""

    def __init__(self, mentions: DataFrame, stored: DataFrame, scratch: ScratchFolder):
        key_counts = (
            _explode_lookup_keys(mentions)
            .groupBy("slice", *_LOOKUP_KEY_COLUMNS)
            .agg(count("*").alias("uses"))
        )
        self._used = scratch.keep(key_counts, "handles")
        matches = self._used.join(_explode_lookup_keys(stored), _LOOKUP_KEY_COLUMNS)
        self._stored_matches = scratch.keep(matches, "stored-matches")
        self._mentions = mentions
        self._scratch = scratch

    def unchanged(self) -> DataFrame:
        """Return each slice's initial state, assuming earlier slices change nothing."""
        return _filter_reachable_restaurants(self._stored_matches)

    def after(self, changes: DataFrame) -> DataFrame:
        """Return each slice's initial state after applying ``changes`` from earlier slices."""
        keyed_changes = _explode_lookup_keys(changes.filter(present("restaurant_id")))
        changed_matches = (
            _with_last_change(self._used, keyed_changes, _LOOKUP_KEY_COLUMNS)
            .filter(present("change"))
            .select("slice", "is_name", "handle", "uses", "change.*")
        )
        # A match is stale if a later change to the same name supersedes it.
        matches = self._stored_matches.unionByName(changed_matches)
        is_current = col("change").isNull() | col("change").eqNullSafe(
            struct(*RESTAURANT_COLUMNS)
        )
        return _filter_reachable_restaurants(
            _with_last_change(matches, changes, NAME_KEY_COLUMNS).filter(is_current)
        )

    def with_trials(
        self, initial_state: DataFrame, rolled_back_changes: DataFrame
    ) -> DataFrame:
        """Add the rolled-back changes of files continued from earlier slices, by ``file_id``.

        The rest of the file must see these changes to detect its conflict, but they must not be
        visible to any other file.
        """
        file_keys = self._used.join(self._first_files, "slice")
        matched = _with_last_change(
            file_keys,
            _explode_lookup_keys(rolled_back_changes),
            ["file_id", *_LOOKUP_KEY_COLUMNS],
        )
        reachable = matched.filter(present("change")).select("slice", "change.*")
        names = (
            reachable.unionByName(initial_state.drop("file_id"))
            .select("slice", *NAME_KEY_COLUMNS)
            .distinct()
        )
        file_name_keys = names.join(self._first_files, "slice")
        latest_changes = _with_last_change(
            file_name_keys, rolled_back_changes, ["file_id", *NAME_KEY_COLUMNS]
        ).filter(present("change"))
        return initial_state.unionByName(
            latest_changes.select("slice", "file_id", "change.*")
        )

    @cached_property
    def _first_files(self) -> DataFrame:
        continuation_groups = self._mentions.filter(slice_index_in_lane() > 0).groupBy(
            "slice", "name_group"
        )
        first_files = continuation_groups.agg(
            min_by("file_id", "seq").alias("file_id")
        ).drop("name_group")
        return self._scratch.keep(first_files.distinct(), "first-files")


def _explode_lookup_keys(df: DataFrame) -> DataFrame:
    lookup_keys = create_map(lit(True), "restaurant_name", lit(False), "external_id")
    return df.select("*", explode(lookup_keys).alias("is_name", "handle")).filter(
        present("handle")
    )


def _with_last_change(
    df: DataFrame, changes: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add ``change``, the latest change to the row's key in any earlier slice (an as-of join).

    Each key has only a few rows per slice, so window partitions stay small even for hot keys.
    """
    change_structs = changes.select(
        *key_columns, "slice", struct(*RESTAURANT_COLUMNS).alias("told")
    )
    preceding_window = (
        Window.partitionBy(*key_columns)
        .orderBy("slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.unionByName(change_structs, allowMissingColumns=True)
        .withColumn("change", last("told", ignorenulls=True).over(preceding_window))
        .filter(col("told").isNull())
        .drop("told")
    )


def _filter_reachable_restaurants(matches: DataFrame) -> DataFrame:
    """Keep only the matched restaurants that a slice's lookups can resolve to.

    Any number of restaurants may share an external id, but each lookup returns only the one with
    the lowest remaining ``restaurant_id``. A slice therefore needs at most two restaurants per
    mention.
    """
    deduplicated = matches.groupBy("slice", *RESTAURANT_COLUMNS).agg(
        F.max("is_name").alias("is_name"), F.max("uses").alias("uses")
    )
    lookup_key = when(col("is_name"), col("restaurant_name")).otherwise(
        col("external_id")
    )
    key_window = Window.partitionBy(
        "slice", "platform_id", "is_name", lookup_key
    ).orderBy("restaurant_id")
    ranked = deduplicated.withColumn("turn", row_number().over(key_window))
    null_file_id = lit(None).cast("bigint").alias("file_id")
    return ranked.filter(col("turn") <= col("uses")).select(
        "slice", null_file_id, *RESTAURANT_COLUMNS
    )
