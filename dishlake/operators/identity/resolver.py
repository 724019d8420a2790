"""Resolve the restaurant mentions in a batch to restaurant ids.

Most names are order-independent and are resolved with an aggregation and a join. Only *contested*
names, which have multiple external ids or share one with another name, are replayed in order.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from dishlake.concurrency import run_concurrently
from dishlake.frames import skew_safe_join
from dishlake.functions.expressions import present
from dishlake.functions.times import utc_now
from dishlake.operators.identity import (
    EXTERNAL_KEY_COLUMNS,
    NAME_KEY_COLUMNS,
    NAME_AND_EXTERNAL_ID_COLUMNS,
    RESTAURANT_COLUMNS,
)
from dishlake.operators.identity.replay import SLICE_ROWS, MentionReplayer, ReplayResult
from dishlake.operators.identity.slices import BY_EXTERNAL_ID, BY_NAME, INSERTED
from dishlake.operators.outcomes import (
    LoadAttempts,
    OnError,
    filter_lines_before_stop,
    get_stopped_files,
)
from dishlake.schema import RESTAURANTS
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import highest_id


@dataclass(frozen=True)
class Resolution:
    """The result of resolving a batch's restaurants.

    ``names`` has one row for each name in ``mentions`` that is not ``contested``; ``replayed``
    holds the results for contested names. Restaurant ids above ``id_base`` are new. ``decided``
    holds the per-file outcomes, and a file's lines apply only up to its position in ``stops``.
    """

    mentions: DataFrame
    names: DataFrame
    id_base: int
    contested: DataFrame | None = None
    replayed: ReplayResult | None = None
    decided: DataFrame | None = None
    stops: DataFrame | None = None

    @property
    def assignments(self) -> DataFrame:
        """Each row's ``seq``, ``action`` and ``restaurant_id`` (null for a conflict)."""
        is_linked = col("stored_external_id").isNotNull() | (
            col("seq") > col("linked_seq")
        )
        action = (
            when(self._is_new() & (col("seq") == col("first_seq")), INSERTED)
            .when(col("external_id").isNotNull() & is_linked, BY_EXTERNAL_ID)
            .otherwise(BY_NAME)
        )
        matched = self._in_effect(self.mentions).join(
            self.names.drop("external_id"), NAME_KEY_COLUMNS
        )
        uncontested = matched.select("seq", action.alias("action"), "restaurant_id")
        if not self.replayed:
            return uncontested
        return uncontested.union(
            self._in_effect(self.replayed.outcomes).select(*uncontested.columns)
        )

    @property
    def conflicts(self) -> DataFrame:
        """The ``seq`` of each conflicting row, and its ``file_id`` if available."""
        columns = [name for name in ("file_id", "seq") if name in self.mentions.columns]
        if not self.replayed:
            return self.mentions.select(*columns).limit(0)
        return self.replayed.outcomes.filter("restaurant_id IS NULL").select(*columns)

    @property
    def changes(self) -> DataFrame:
        """The final name and external id of each inserted or updated restaurant."""
        gains_external_id = (
            col("stored_external_id").isNull() & col("external_id").isNotNull()
        )
        uncontested = self.names.filter(self._is_new() | gains_external_id).select(
            *RESTAURANT_COLUMNS
        )
        return (
            uncontested.unionByName(self.replayed.restaurants)
            if self.replayed
            else uncontested
        )

    def assign(self, staged: DataFrame) -> DataFrame:
        """Return the staged rows that were applied, each with its ``restaurant_id``.

        Only rows with a contested name are joined on ``seq``. The rest are joined on the name key.
        """
        staged = self._in_effect(staged)
        uncontested = staged.join(
            self.names.select(*NAME_KEY_COLUMNS, "restaurant_id"), NAME_KEY_COLUMNS
        )
        if not self.replayed:
            return uncontested
        replayed_ids = self.replayed.outcomes.filter(present("restaurant_id")).select(
            "seq", "restaurant_id"
        )
        contested = staged.join(self.contested, NAME_KEY_COLUMNS, "left_semi")
        return uncontested.unionByName(contested.join(replayed_ids, "seq"))

    def merged(self, stored: DataFrame) -> DataFrame:
        """Return the stored restaurants with the changes upserted, preserving ``created_at``."""
        creation_times = stored.select("restaurant_id", "created_at")
        upserts = self.changes.join(creation_times, "restaurant_id", "left").withColumn(
            "created_at", when(self._is_new(), utc_now()).otherwise(col("created_at"))
        )
        return stored.join(self.changes, "restaurant_id", "left_anti").unionByName(
            upserts
        )

    def _is_new(self) -> Column:
        return col("restaurant_id") > self.id_base

    def _in_effect(self, df: DataFrame) -> DataFrame:
        return filter_lines_before_stop(df, self.stops) if self.stops else df


def extract_mentions(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the restaurant name and external id referenced by each loadable staged row."""
    external_id = col("restaurant_external_id").alias("external_id")
    return staged.filter("to_restaurants").select(
        "seq", *NAME_KEY_COLUMNS, external_id, *extra_columns
    )


class RestaurantResolver:
    """Resolves *mentions* (``seq``, ``platform_id``, ``restaurant_name``, ``external_id``)."""

    def __init__(
        self, stored: DataFrame, scratch: ScratchFolder, slice_rows: int = SLICE_ROWS
    ):
        self._stored = stored
        self._scratch = scratch
        self._slice_rows = slice_rows
        self._id_base = highest_id(stored, RESTAURANTS)

    def resolve(self, mentions: DataFrame) -> Resolution:
        """Resolve mentions with row-level error handling: a conflict affects only its own row."""
        contested = self._contested_names(mentions)
        names, replay_result = run_concurrently(
            self._scratch.spark,
            lambda: self._uncontested_names(mentions, contested),
            lambda: self._replay(mentions, contested, attempts=None),
        )
        return Resolution(mentions, names, self._id_base, contested, replay_result)

    def resolve_files(self, mentions: DataFrame, attempts: LoadAttempts) -> Resolution:
        """Resolve mentions that have a ``file_id`` and determine each file's outcome.

        The two steps are interdependent: a conflict can fail a file, whose remaining lines then
        cannot rename any restaurant.
        """
        if attempts.on_error is OnError.QUARANTINE:
            file_outcomes = self._scratch.keep(attempts.decide(), "decided-files")
            stops = self._stops(file_outcomes)
            resolution = self.resolve(filter_lines_before_stop(mentions, stops))
            return replace(resolution, decided=file_outcomes, stops=stops)
        contested, files = run_concurrently(
            self._scratch.spark,
            lambda: self._contested_names(mentions),
            lambda: self._scratch.keep(attempts.files, "attempts"),
        )
        replay_result = self._replay(
            mentions, contested, replace(attempts, files=files)
        )
        file_outcomes = replay_result.decided
        stops = self._stops(replay_result.decided)
        names = self._uncontested_names(
            filter_lines_before_stop(mentions, stops), contested
        )
        return Resolution(
            mentions,
            names,
            self._id_base,
            contested,
            replay_result,
            file_outcomes,
            stops,
        )

    def resolve_uncontested(self, mentions: DataFrame) -> Resolution:
        """Resolve mentions that have no external ids and are therefore order-independent."""
        names = self._scratch.keep(self._name_summary(mentions), "names")
        return Resolution(mentions, names, self._id_base)

    def _stops(self, file_outcomes: DataFrame) -> DataFrame:
        """Materialise the stopped files so Spark knows their size and can broadcast them.

        This avoids shuffling the lines they are joined to.
        """
        return self._scratch.keep(get_stopped_files(file_outcomes), "stops")

    def _uncontested_names(
        self, mentions: DataFrame, contested: DataFrame
    ) -> DataFrame:
        names = self._name_summary(mentions).join(
            contested, NAME_KEY_COLUMNS, "left_anti"
        )
        return self._scratch.keep(names, "uncontested-names")

    def _name_summary(self, mentions: DataFrame) -> DataFrame:
        """Return one row per mentioned name with its restaurant id and external id.

        ``first_seq`` is the name's first mention and ``linked_seq`` its first with an external id.
        """
        restaurant_id = coalesce(F.min("restaurant_id"), F.min("seq") + self._id_base)
        pairs = mentions.groupBy(*NAME_AND_EXTERNAL_ID_COLUMNS).agg(
            F.min("seq").alias("seq")
        )
        stored = self._stored.select(
            *NAME_KEY_COLUMNS,
            "restaurant_id",
            col("external_id").alias("stored_external_id"),
        )
        return (
            pairs.unionByName(stored, allowMissingColumns=True)
            .groupBy(*NAME_KEY_COLUMNS)
            .agg(
                restaurant_id.alias("restaurant_id"),
                F.min("seq").alias("first_seq"),
                F.min(when(col("external_id").isNotNull(), col("seq"))).alias(
                    "linked_seq"
                ),
                F.max("external_id").alias("external_id"),
                F.max("stored_external_id").alias("stored_external_id"),
            )
            .filter(col("first_seq").isNotNull())
        )

    def _with_stored(self, mentions: DataFrame) -> DataFrame:
        return mentions.unionByName(
            self._stored.select(*RESTAURANT_COLUMNS), allowMissingColumns=True
        )

    def _contested_names(self, mentions: DataFrame) -> DataFrame:
        pairs = (
            self._with_stored(mentions)
            .select(*NAME_AND_EXTERNAL_ID_COLUMNS)
            .filter(present(*NAME_AND_EXTERNAL_ID_COLUMNS))
            .distinct()
        )
        names_per_id = pairs.groupBy(*EXTERNAL_KEY_COLUMNS).count()
        pairs_with_counts = skew_safe_join(pairs, names_per_id, EXTERNAL_KEY_COLUMNS)
        # The sum is 1 only if the name has exactly one external id and no other name shares it.
        link_counts = pairs_with_counts.groupBy(*NAME_KEY_COLUMNS).agg(
            F.sum("count").alias("reach")
        )
        return self._scratch.keep(
            link_counts.filter(col("reach") > 1).drop("reach"), "contested"
        )

    def _replay(
        self, mentions: DataFrame, contested: DataFrame, attempts: LoadAttempts | None
    ) -> ReplayResult:
        contested_rows = self._with_stored(mentions).join(
            contested, NAME_KEY_COLUMNS, "left_semi"
        )
        return MentionReplayer(
            self._id_base, self._scratch, attempts, self._slice_rows
        ).run(contested_rows)
