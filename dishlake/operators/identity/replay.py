"""Replay order-dependent restaurant histories in parallel, matching the sequential result.

Only the head (first row) of each run is replayed, in bounded slices that execute in parallel. A
slice has two dependencies on other slices: its initial restaurant state, if it continues a group,
and the lines at which files fail because of conflicts elsewhere. Each slice runs speculatively on
the current estimate of both and is rerun if that estimate changes. Every line depends only on
earlier lines, so the estimates converge to the sequential result.

Speculation continues as long as most of the slices run in a pass converge. When they don't, for
example when a placeholder id moves between many restaurants, each lane (an ordered sequence of
slices) advances only its first stale slice. Each slice therefore runs only a few times, regardless
of the length of its lane.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, min_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from dishlake.concurrency import run_concurrently
from dishlake.frames import skew_safe_join, repartition_across_cores, get_parallelism
from dishlake.functions.expressions import present
from dishlake.operators.identity import NAME_KEY_COLUMNS, RESTAURANT_COLUMNS, runs
from dishlake.operators.identity.handover import SliceStatePropagator
from dishlake.operators.identity.slices import (
    NAME_CONFLICT,
    REPLAY_SCHEMA,
    Mention,
    replay_slice,
)
from dishlake.operators.outcomes import LoadAttempts, OnError
from dishlake.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

# Replaying a slice of this size takes one task a few seconds and a few hundred MB of memory.
SLICE_ROWS = 500_000

# Maximum stale slices to rerun per lane after zero, one and two passes with poor convergence.
_LOOKAHEAD = (math.inf, 3, 1)

# File-level columns attached to each mention, and their Spark SQL types.
_FILE_TYPES = {"file_id": "bigint", "content": "string", "stop_seq": "bigint"}


@dataclass(frozen=True)
class ReplayHistory:
    """Outcomes and state changes produced by replaying the run heads."""

    rows: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """``seq``, ``action`` and ``restaurant_id`` of each applied or conflicting mention."""
        return self.rows.where(present("action")).select(
            "seq", "action", "restaurant_id"
        )

    @property
    def conflicts(self) -> DataFrame:
        return self.rows.where(col("action") == NAME_CONFLICT).select("file_id", "seq")

    @property
    def changes(self) -> DataFrame:
        """The names changed by each slice; ``restaurant_id`` is null if the name was released."""
        return self.rows.where("action IS NULL AND file_id IS NULL").select(
            "slice", *RESTAURANT_COLUMNS
        )

    @property
    def trials(self) -> DataFrame:
        """The changes that were rolled back with their file."""
        rolled_back = self.rows.where("action IS NULL AND file_id IS NOT NULL")
        return rolled_back.select("slice", "file_id", *RESTAURANT_COLUMNS)

    @property
    def earliest_changes(self) -> ReplayHistory:
        """The first change to each name, plus its first rolled-back change in each file."""
        grouped_changes = self.rows.where("action IS NULL").groupBy(
            "file_id", *NAME_KEY_COLUMNS
        )
        return ReplayHistory(
            grouped_changes.agg(min_by(struct("*"), "slice").alias("row")).select(
                "row.*"
            )
        )

    @property
    def restaurants(self) -> DataFrame:
        """The final name and external id of each inserted or updated restaurant."""
        latest = max_by(struct("external_id", "restaurant_id"), "slice").alias("last")
        latest_by_name = (
            self.changes.groupBy(*NAME_KEY_COLUMNS)
            .agg(latest)
            .select(*NAME_KEY_COLUMNS, "last.*")
        )
        return latest_by_name.where(present("restaurant_id"))


@dataclass(frozen=True)
class ReplayResult:
    """Per-mention ``outcomes``, changed ``restaurants`` and per-file outcomes (``decided``).

    ``outcomes`` may include lines after their file's stop position.
    """

    outcomes: DataFrame
    restaurants: DataFrame
    decided: DataFrame | None


@dataclass(frozen=True)
class MentionReplayer:
    """Replays contested mentions, assigning new restaurants ids above ``id_base``.

    If ``attempts`` is set, a name conflict fails its file.
    """

    id_base: int
    scratch: ScratchFolder
    attempts: LoadAttempts | None = None
    slice_rows: int = SLICE_ROWS

    def run(self, contested: DataFrame) -> ReplayResult:
        """Replay the mentions in ``contested`` against its stored restaurants (null ``seq``)."""
        with_runs = runs.assign_runs(
            contested, self.attempts is not None, self.slice_rows, self.scratch
        )
        with_runs, row_count = self.scratch.keep_counted(with_runs, "runs")
        num_lanes = max(
            get_parallelism(self.scratch.spark), math.ceil(row_count / self.slice_rows)
        )
        heads, stats = self.scratch.keep_measured(
            runs.assign_head_slices(with_runs, num_lanes, self.slice_rows),
            "heads",
            continuing=count_if(runs.slice_index_in_lane() > 0),
        )
        stored = heads.where("seq IS NULL").select("slice", *RESTAURANT_COLUMNS)
        heads = heads.where(present("seq")).drop("restaurant_id")
        mentions = with_runs.where(present("seq")).drop("restaurant_id")
        initial_state, propagator = stored, None
        if stats["continuing"]:
            propagator = SliceStatePropagator(heads, stored.drop("slice"), self.scratch)
            initial_state = self.scratch.keep(propagator.unchanged(), "start")
        history, file_outcomes = self._settle(heads, initial_state, propagator)
        outcomes = runs.propagate_head_outcomes(mentions, history.outcomes)
        output_columns = (
            c
            for c in ("file_id", "seq", "action", "restaurant_id")
            if c in outcomes.columns
        )
        outcomes = self.scratch.keep(outcomes.select(*output_columns), "outcomes")
        return ReplayResult(outcomes, history.restaurants, file_outcomes)

    @property
    def _whole_files(self) -> bool:
        return self.attempts is not None and self.attempts.on_error is OnError.ROLLBACK

    def _replayed(
        self, mentions: DataFrame, initial_state: DataFrame, stops: DataFrame | None
    ) -> DataFrame:
        if stops is None:
            missing_columns = _FILE_TYPES.keys() - mentions.columns
            mentions = mentions.withColumns(
                {c: lit(None).cast(_FILE_TYPES[c]) for c in missing_columns}
            )
        else:
            mentions = mentions.join(stops, "file_id")
        id_base = self.id_base
        rollback_on_error = self._whole_files

        def replay(table: pa.Table) -> pa.Table:
            return replay_slice(table, id_base, rollback_on_error)

        mentions = mentions.select("slice", *Mention._fields)
        replay_input = mentions.unionByName(initial_state, allowMissingColumns=True)
        slices = repartition_across_cores(replay_input, "slice").groupBy("slice")
        return slices.applyInArrow(replay, from_arrow_schema(REPLAY_SCHEMA))

    def _settle(
        self,
        heads: DataFrame,
        initial_state: DataFrame,
        propagator: SliceStatePropagator | None,
    ) -> tuple[ReplayHistory, DataFrame | None]:
        """Replay slices until their initial states and the file stop positions converge."""
        stops = self.attempts and self.attempts.certain_stops()
        replay_log = _ReplayLog(
            self._replayed(heads, initial_state, stops), self.scratch
        )
        if not propagator and not self.attempts:
            return replay_log.history, None
        # In the first pass, each slice inserts its own copy of a new restaurant. Using only the
        # earliest insert propagates its id to all later slices at once, not one slice per pass.
        assumed_history = replay_log.history.earliest_changes
        pending = heads.select("slice").limit(0)
        backoff_level = 0
        stale_threshold = math.inf
        for pass_number in count(1):
            next_state, file_outcomes = run_concurrently(
                self.scratch.spark,
                lambda: (
                    self._handed_over(propagator, assumed_history)
                    if propagator
                    else initial_state
                ),
                lambda: self._decided(replay_log.history),
            )
            if propagator:
                pending = pending.union(
                    _symmetric_difference(initial_state, next_state).select("slice")
                )
            if file_outcomes:
                changed_files = (
                    _symmetric_difference(stops, file_outcomes.select(*_FILE_TYPES))
                    .select("file_id")
                    .distinct()
                )
                pending = pending.union(
                    skew_safe_join(heads, changed_files, "file_id").select("slice")
                )
            initial_state, stops = next_state, file_outcomes and file_outcomes.select(
                *_FILE_TYPES
            )
            stale, stale_count = self.scratch.keep_counted(
                pending.distinct(), "stale-slices"
            )
            if not stale_count and (pass_number > 1 or not propagator):
                return replay_log.history, file_outcomes

            should_back_off = (
                stale_count >= stale_threshold or _LOOKAHEAD[backoff_level] == 1
            )
            backoff_level = (
                min(backoff_level + 1, len(_LOOKAHEAD) - 1) if should_back_off else 0
            )
            scheduled, scheduled_count, pending = stale, stale_count, stale.limit(0)
            if should_back_off:
                scheduled, scheduled_count = self._first_in_each_lane(
                    stale, _LOOKAHEAD[backoff_level]
                )
                pending = stale.join(scheduled, "slice", "left_anti")
            stale_threshold = (
                stale_count - scheduled_count / 2 if scheduled_count else math.inf
            )
            if scheduled_count:
                log.info(
                    "replaying %d slices of restaurant history again", scheduled_count
                )
                rerun_inputs = (
                    df.join(scheduled, "slice", "left_semi")
                    for df in (heads, initial_state)
                )
                replay_log.add(scheduled, self._replayed(*rerun_inputs, stops))
            assumed_history = replay_log.history

    def _first_in_each_lane(
        self, slices: DataFrame, limit: int
    ) -> tuple[DataFrame, int]:
        row_number = F.row_number().over(
            Window.partitionBy(runs.slice_lane()).orderBy("slice")
        )
        first_slices = slices.withColumn("turn", row_number).where(col("turn") <= limit)
        return self.scratch.keep_counted(first_slices.select("slice"), "due-slices")

    def _handed_over(
        self, propagator: SliceStatePropagator, assumed_history: ReplayHistory
    ) -> DataFrame:
        initial_state = propagator.after(assumed_history.changes)
        if self._whole_files:
            initial_state = propagator.with_trials(
                initial_state, assumed_history.trials
            )
        return self.scratch.keep(initial_state, "start")

    def _decided(self, history: ReplayHistory) -> DataFrame | None:
        if self.attempts is None:
            return None
        return self.scratch.keep(
            self.attempts.decide(history.conflicts), "decided-files"
        )


class _ReplayLog:
    """Append-only log of replay output. ``history`` holds the latest pass for each slice."""

    def __init__(self, first_pass: DataFrame, scratch: ScratchFolder):
        self._scratch, self._passes = scratch, 0
        self._rows = scratch.new_path("history")
        self._reruns = scratch.new_path("reruns")
        self.history = ReplayHistory(self._append(first_pass, self._rows).drop("pass"))

    def add(self, slices: DataFrame, results: DataFrame) -> None:
        self._passes += 1
        results, reruns = run_concurrently(
            self._scratch.spark,
            lambda: self._append(results, self._rows),
            lambda: self._append(slices, self._reruns),
        )
        is_superseded = (results["slice"] == reruns["slice"]) & (
            results["pass"] < reruns["pass"]
        )
        self.history = ReplayHistory(
            results.join(reruns, is_superseded, "left_anti").drop("pass")
        )

    def _append(self, df: DataFrame, path: str) -> DataFrame:
        return self._scratch.append(df.withColumn("pass", lit(self._passes)), path)


def _symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows found in exactly one input. Both inputs must be free of duplicates."""
    row_counts = before.unionByName(after).groupBy(*before.columns).count()
    return row_counts.where(col("count") == 1)
