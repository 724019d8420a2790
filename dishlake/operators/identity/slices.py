"""Apply the restaurant matching rules sequentially to one bounded slice inside a Spark task."""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BY_EXTERNAL_ID = "by_external_id"
BY_NAME = "by_name"
INSERTED = "inserted"
NAME_CONFLICT = "name_conflict"

# A row with an action is a mention's outcome. A row without one is the final state of a name that
# the slice changed: its restaurant, or null if the name was released. If such a row has a file_id,
# it is a *trial* change, which was rolled back with that file.
REPLAY_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "file_id": pa.int64(),
        "seq": pa.int64(),
        "action": pa.string(),
        "restaurant_id": pa.int64(),
        "platform_id": pa.int64(),
        "restaurant_name": pa.string(),
        "external_id": pa.string(),
    }
)

# (platform_id, restaurant_name)
NameKey = tuple[int, str]


class Mention(NamedTuple):
    """The restaurant reference in one incoming row.

    ``content`` is equal for duplicate files, and null when files cannot fail. Rows at or after
    ``stop_seq`` are known to have no effect.
    """

    seq: int
    platform_id: int
    restaurant_name: str
    external_id: str | None
    file_id: int | None
    content: str | None
    stop_seq: int | None


class RestaurantRecord(NamedTuple):
    """The restaurant that a name currently maps to."""

    restaurant_id: int
    external_id: str | None


RestaurantsByName = dict[NameKey, RestaurantRecord | None]


class MentionOutcome(NamedTuple):
    file_id: int | None
    seq: int
    action: str
    restaurant_id: int | None


class Directory:
    """An index of restaurants by name and by external id, with an undo log for rollbacks."""

    def __init__(self, restaurants: RestaurantsByName, id_base: int):
        self.holders: RestaurantsByName = {}
        self._id_base = id_base
        self._log: list[tuple[int, NameKey, RestaurantRecord | None]] = []
        self._claims: dict[tuple[int, str], list[tuple[RestaurantRecord, NameKey]]] = (
            defaultdict(list)
        )
        for name, record in restaurants.items():
            self._assign(name, record)

    def resolve(self, mention: Mention) -> MentionOutcome:
        seq = mention.seq
        external_id = mention.external_id
        name = (mention.platform_id, mention.restaurant_name)
        existing_record = self.holders.get(name)
        name_by_external_id = external_id and self._name_with(
            mention.platform_id, external_id
        )
        if name_by_external_id and name_by_external_id != name:
            if existing_record:
                return MentionOutcome(mention.file_id, seq, NAME_CONFLICT, None)
            self.change(seq, name, self.holders[name_by_external_id])
            self.change(seq, name_by_external_id, None)
        elif not existing_record:
            self.change(seq, name, RestaurantRecord(self._id_base + seq, external_id))
        elif external_id and not name_by_external_id:
            self.change(seq, name, existing_record._replace(external_id=external_id))
        action = (
            BY_EXTERNAL_ID
            if name_by_external_id
            else BY_NAME if existing_record else INSERTED
        )
        return MentionOutcome(
            mention.file_id, seq, action, self.holders[name].restaurant_id
        )

    @property
    def change_count(self) -> int:
        return len(self._log)

    def changes_after(self, log_offset: int) -> RestaurantsByName:
        """Return the current state of the names changed after the first ``log_offset`` changes."""
        return {name: self.holders[name] for _, name, _ in self._log[log_offset:]}

    def change(self, seq: int, name: NameKey, record: RestaurantRecord | None) -> None:
        self._log.append((seq, name, self.holders.get(name)))
        self._assign(name, record)

    def undo_from(self, seq: int) -> None:
        while self._log and self._log[-1][0] >= seq:
            _, name, previous = self._log.pop()
            self._assign(name, previous)

    def _name_with(self, platform_id: int, external_id: str) -> NameKey | None:
        """Return the name of the lowest-id restaurant with this external id.

        Stale heap entries are removed lazily during the lookup.
        """
        heap = self._claims[platform_id, external_id]
        while heap:
            record, name = heap[0]
            if self.holders[name] == record:
                return name
            heapq.heappop(heap)
        return None

    def _assign(self, name: NameKey, record: RestaurantRecord | None) -> None:
        self.holders[name] = record
        if record and record.external_id:
            heapq.heappush(self._claims[name[0], record.external_id], (record, name))


class SliceReplayer:
    """Applies mentions file by file, collecting committed outcomes and conflicts.

    ``start`` is the initial state. It maps None to the existing restaurants, and each file id to
    the trial changes that the file made in earlier slices.
    """

    def __init__(
        self,
        start: dict[int | None, RestaurantsByName],
        id_base: int,
        atomic_files: bool,
    ):
        self.directory = Directory(start.pop(None, {}), id_base)
        self.outcomes: list[MentionOutcome] = []
        self.trials: dict[int, RestaurantsByName] = {}
        self._earlier_trials = start
        self._whole_files = atomic_files
        self._completed: set[str] = set()

    def apply_file(self, mentions: list[Mention]) -> None:
        """Apply one file's mentions in order.

        A name conflict stops a file that can fail, and with ``atomic_files`` rolls it back entirely.

        A file that is known to stop, or duplicates a completed one, is still applied and then
        rolled back: its status may be revised later, which requires knowing its first conflict.
        """
        first = mentions[0]
        for name, record in self._earlier_trials.get(first.file_id, {}).items():
            self.directory.change(first.seq, name, record)
        log_offset = self.directory.change_count

        file_outcomes, stop_seqs = [], (
            [] if first.stop_seq is None else [first.stop_seq]
        )
        for outcome in map(self.directory.resolve, mentions):
            file_outcomes.append(outcome)
            if first.content and outcome.action == NAME_CONFLICT:
                stop_seqs.append(outcome.seq)
                break
        if first.content in self._completed:
            stop_seqs.append(first.seq)
        if stop_seqs and self._whole_files:
            self.trials[first.file_id] = self.directory.changes_after(log_offset)
            stop_seqs.append(first.seq)

        if stop_seqs:
            stop_seq = min(stop_seqs)
            self.directory.undo_from(stop_seq)
            file_outcomes = [
                o
                for o in file_outcomes
                if o.seq < stop_seq or o.action == NAME_CONFLICT
            ]
        elif first.content:
            self._completed.add(first.content)
        self.outcomes += file_outcomes


def replay_slice(table: pa.Table, id_base: int, atomic_files: bool) -> pa.Table:
    """Apply a slice's mentions in order. Rows with a null ``seq`` provide the initial state."""
    initial_state: dict[int | None, RestaurantsByName] = defaultdict(dict)
    for row in table.filter(table["seq"].is_null()).to_pylist():
        name = (row["platform_id"], row["restaurant_name"])
        record = RestaurantRecord(row["restaurant_id"], row["external_id"])
        initial_state[row["file_id"]][name] = (
            None if record.restaurant_id is None else record
        )

    replayer = SliceReplayer(initial_state, id_base, atomic_files)
    sorted_table = table.filter(table["seq"].is_valid()).sort_by("seq")
    mentions = map(
        Mention, *(_to_interned_list(sorted_table[field]) for field in Mention._fields)
    )
    for _, file_mentions in groupby(mentions, attrgetter("file_id")):
        replayer.apply_file(list(file_mentions))

    results = [(*outcome, None, None, None) for outcome in replayer.outcomes]
    for file_id, changes in {
        None: replayer.directory.changes_after(0),
        **replayer.trials,
    }.items():
        for name, record in changes.items():
            restaurant_id, external_id = record or (None, None)
            results.append((file_id, None, None, restaurant_id, *name, external_id))
    if not results:
        return REPLAY_SCHEMA.empty_table()
    slice_ids = pa.repeat(table["slice"][0], len(results))
    return pa.table([slice_ids, *zip(*results)], schema=REPLAY_SCHEMA)


def _to_interned_list(column: pa.ChunkedArray) -> list:
    """Convert a column to a list, interning equal strings. Faster than ``to_pylist``."""
    return column.to_pandas(integer_object_nulls=True).tolist()
