"""A warehouse of Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, so a load that failed between two table overwrites could not be
retried safely. Data files are therefore immutable. Each write goes to a new directory under
``<root>/<table>/``, and a transaction commits by creating a small JSON manifest in
``<root>/versions/``. The manifest lists the directories of the changed tables, and lists individual
files only if they have been replaced. Readers see only committed versions. Only one writer is
supported at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from dishlake.concurrency import run_concurrently
from dishlake.errors import ConcurrentWriteError, MissingPathError
from dishlake.functions.expressions import is_in
from dishlake.schema import WAREHOUSE_TABLES, Table
from dishlake.sources.filesystem import Folder, escape_glob
from dishlake.sources.tables import empty_table, highest_id, read_table, table_path

# A merge rewrites parts below this size without checking for matching keys, which compacts them.
SMALL_FILE_BYTES = 8 * 2**20

_MEGABYTE = 2**20
_MAX_SIMILAR_PARTS = 16
_SPARE_FILES = 8
_MAX_BROADCAST_IDS = 2_000_000
# Row groups smaller than the default let a filter on the sort columns skip most of a file.
_SORTED_ROW_GROUP_BYTES = 16 * 2**20
# Identify a file by its last three path segments, so that the warehouse can be relocated.
_FILE_ID_EXPR = "substring_index(_metadata.file_path, '/', -3)"


class Part(NamedTuple):
    """A data directory. ``files`` (a count) and ``size`` (bytes) exclude the ``replaced`` files.

    The path is relative to the warehouse root, except for external data registered at creation.
    If the table is partitioned by platform, ``platform_id`` is the partition value.
    """

    path: str
    platform_id: int | None
    files: int
    size: int
    replaced: Sequence[str] = ()


class TableManifest(NamedTuple):
    """A table's parts and maximum id (if known), as of the ``version`` that last changed it."""

    version: int = 0
    parts: Sequence[Part] = ()
    highest_id: int | None = None


class Warehouse:
    """A snapshot of the latest committed version as of the last open, refresh or commit."""

    def __init__(
        self, spark: SparkSession, root: str, small_file_bytes: int = SMALL_FILE_BYTES
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.small_file_bytes = small_file_bytes
        self.version = 0
        self._tables: dict[str, TableManifest] = {}
        self._batches: dict[str, int] = {}
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Warehouse:
        warehouse = cls(spark, root)
        if not warehouse.version:
            raise MissingPathError(f"no warehouse has been set up at {root}")
        return warehouse

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, start_from: str | None = None
    ) -> Warehouse:
        """Create any of the seven warehouse tables that are missing, keeping existing ones.

        A new table is empty unless the ``start_from`` directory contains ``<table>.parquet``.
        Unless partitioned, those files are referenced in place. They are never modified.
        """
        warehouse = cls(spark, root)
        missing_tables = [
            table for table in WAREHOUSE_TABLES if not warehouse.has(table)
        ]
        if missing_tables:
            with warehouse.change() as txn:
                run_concurrently(
                    spark, *(partial(txn.add, t, start_from) for t in missing_tables)
                )
        return warehouse

    @property
    def root(self) -> str:
        return self.folder.path

    def refresh(self) -> None:
        """Load the latest version, using exponential search to avoid listing every version."""
        previous_version, step = self.version, 1
        while step:
            if self.folder.exists(_version_file_path(self.version + step)):
                self.version, step = self.version + step, step * 2
            else:
                step //= 2
        if self.version > previous_version:
            read_commit = cache(
                lambda n: json.loads(self.folder.read_text(_version_file_path(n)))
            )
            self._tables, self._batches = {}, read_commit(self.version)["batches"]
            for name, version in read_commit(self.version)["listed_in"].items():
                _, parts, max_id = read_commit(version)["tables"][name]
                self._tables[name] = TableManifest(
                    version, [Part(*part) for part in parts], max_id
                )

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(
        self, table: Table, platform_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered to the given platforms."""
        return self.read_parts(
            table, self._tables.get(table.name, TableManifest()).parts, platform_ids
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Return all tables by name, including those added by jobs, such as the quarantine."""
        tables = {table.name: self.read(table) for table in WAREHOUSE_TABLES}
        for name, manifest in self._tables.items():
            if manifest.parts and name not in tables:
                tables[name] = self._scan(self.spark.read, manifest.parts)
        return tables

    def read_parts(
        self,
        table: Table,
        parts: Sequence[Part],
        platform_ids: Collection[int] | None = None,
    ) -> DataFrame:
        parts = _filter_parts_by_platform(parts, platform_ids)
        if not parts:
            return empty_table(self.spark, table)
        df = self._scan(self.spark.read.schema(table.ddl), parts)
        return (
            df
            if platform_ids is None
            else df.filter(is_in("platform_id", platform_ids))
        )

    def has_batch(self, stream_name: str, batch_id: int) -> bool:
        """Return whether the micro-batch is already committed, making its replay a no-op."""
        return batch_id <= self._batches.get(stream_name, -1)

    def superseded_files(self) -> Iterator[str]:
        """Yield the files and directories that this version no longer references.

        Nothing is deleted here. They are safe to delete once no reader uses an older version.
        Paths that may belong to an in-progress transaction are excluded.
        """
        for table_name, manifest in self._tables.items():
            active_parts = {part.path: part for part in manifest.parts}
            write_dirs = self.folder.subfolders(table_name)
            for write_dir in (
                d for d in write_dirs if int(d.split("-")[0]) <= self.version
            ):
                for path in self.part_paths(f"{table_name}/{write_dir}"):
                    if path not in active_parts:
                        yield self.folder.child(path)
                        continue
                    for file_id in active_parts[path].replaced:
                        yield self.folder.child(f"{path}/{file_id.rpartition('/')[2]}")

    def part_paths(self, write_dir: str) -> list[str]:
        """Return a write's platform partition directories, or ``write_dir`` if it has none."""
        partition_dirs = self.folder.subfolders(write_dir, "platform=*")
        return [f"{write_dir}/{name}" for name in partition_dirs] or [write_dir]

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically, unless the block raises."""
        txn = Transaction(self, dict(self._tables), dict(self._batches))
        yield txn
        commit = {
            "tables": {n: t for n, t in txn.tables.items() if t.version == txn.version},
            "listed_in": {
                name: manifest.version for name, manifest in txn.tables.items()
            },
            "batches": txn.batches,
        }
        if not self.folder.create_text(
            _version_file_path(txn.version), json.dumps(commit)
        ):
            raise ConcurrentWriteError(f"another writer changed {self.root}")
        self.version, self._tables, self._batches = txn.version, txn.tables, txn.batches

    def _scan(self, reader, parts: Sequence[Part]) -> DataFrame:
        paths = (
            p.path if _is_external_part(p) else self.folder.child(p.path) for p in parts
        )
        df = reader.parquet(*map(escape_glob, paths))
        replaced_files = [file_id for part in parts for file_id in part.replaced]
        return (
            df.filter(~is_in(_FILE_ID_EXPR, replaced_files)) if replaced_files else df
        )


class Transaction:
    """A set of uncommitted writes. Different tables may be written from different threads."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: dict[str, TableManifest],
        batches: dict[str, int],
    ):
        self.warehouse = warehouse
        self.version = warehouse.version + 1
        self.tables = tables
        self.batches = batches

    def read(self, table: Table) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return self.warehouse.read_parts(table, self._parts(table))

    def locate(
        self, table: Table, platform_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read some or all platforms, adding a ``file`` column with each row's source file."""
        return self._located(
            table,
            _filter_parts_by_platform(self._parts(table), platform_ids),
            platform_ids,
        )

    def highest_id(self, table: Table) -> int:
        """Return the id high-water mark. It is computed once, then maintained by writes."""
        if self._listing(table).highest_id is None:
            self._update(table, highest_id=highest_id(self.read(table), table))
        return self._listing(table).highest_id

    def add(self, table: Table, start_from: str | None = None) -> None:
        spark = self.warehouse.spark
        source = start_from and Folder(spark, table_path(start_from, table))
        if not source or not source.exists():
            self._update(table, parts=[], highest_id=0)
        elif source.is_partitioned():
            # Partition values are stored in directory names, not in the files, so copy the data.
            self.replace(table, read_table(spark, start_from, table))
        else:
            self._update(table, parts=[Part(source.path, None, *source.measure())])

    def drop(self, table: Table) -> None:
        del self.tables[table.name]

    def replace(self, table: Table, df: DataFrame) -> None:
        self._update(table, parts=self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        self._add_parts(table, self._write(table, df))

    def compact(self, table: Table) -> None:
        """Rewrite the table clustered by its sort columns, so each file covers a narrow range."""
        self.replace(table, _cluster_rows(table, self.read(table)))

    def merge(
        self,
        table: Table,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files containing any key in ``keys_df`` by passing them to ``merge_fn``.

        The keys must be distinct. Small parts are always rewritten. Other files are scanned only
        for their key columns and left in place, so write volume scales with the affected data
        rather than with the table size.
        """
        parts = self._parts(table)
        threshold = self.warehouse.small_file_bytes
        large_parts = [part for part in parts if part.size >= threshold]
        df = self._read_for_rewrite(
            table, [part for part in parts if part.size < threshold]
        )
        self._update(table, parts=large_parts)
        if large_parts:
            matched_df = self._located(table, large_parts).join(
                keys_df, keys_df.columns, "left_semi"
            )
            df = df.union(self._take_files(table, matched_df))
        self.append(table, merge_fn(df))

    def replace_keys(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching the distinct keys in ``keys_df`` and insert ``df``."""

        def merge_fn(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
                table.conform(df)
            )

        self.merge(table, keys_df, merge_fn)

    def upsert(
        self, table: Table, df: DataFrame, outdated_df: DataFrame, num_outdated: int
    ) -> DataFrame:
        """Replace ``num_outdated`` existing rows with ``df`` and return the new rows as written.

        ``outdated_df`` holds the key columns of the rows to replace and their ``file`` column from
        ``locate``. New rows are written to separate files. Corrections mostly affect recent rows,
        so separating them from older ones keeps later rewrites small.
        """

        def write_retained_rows() -> list[Part]:
            if not num_outdated:
                return []
            ids_df = outdated_df.drop("file")
            ids_df = broadcast(ids_df) if num_outdated <= _MAX_BROADCAST_IDS else ids_df
            retained_df = affected_df.join(ids_df, ids_df.columns, "left_anti")
            return self._write(table, retained_df, has_new_ids=False)

        affected_df = self._take_files(table, outdated_df) if num_outdated else None
        retained_parts, new_parts = run_concurrently(
            self.warehouse.spark, write_retained_rows, partial(self._write, table, df)
        )
        self._add_parts(table, retained_parts + new_parts)
        return self.warehouse.read_parts(table, new_parts)

    def record_batch(self, stream_name: str, batch_id: int) -> None:
        self.batches[stream_name] = batch_id

    def _listing(self, table: Table) -> TableManifest:
        return self.tables.get(table.name, TableManifest())

    def _parts(self, table: Table) -> Sequence[Part]:
        return self._listing(table).parts

    def _update(self, table: Table, **fields: object) -> None:
        self.tables[table.name] = self._listing(table)._replace(
            version=self.version, **fields
        )

    def _located(
        self,
        table: Table,
        parts: Sequence[Part],
        platform_ids: Collection[int] | None = None,
    ) -> DataFrame:
        id_expr, size_expr = (
            (_FILE_ID_EXPR, "_metadata.file_size") if parts else ("''", "0L")
        )
        file_col = expr(f"named_struct('id', {id_expr}, 'size', {size_expr})")
        return self.warehouse.read_parts(table, parts, platform_ids).withColumn(
            "file", file_col
        )

    def _take_files(self, table: Table, matched_df: DataFrame) -> DataFrame:
        """Remove the files referenced by ``matched_df`` from the table and return all their rows."""
        parts = {_folder_id(part): part for part in self._parts(table)}
        sizes_by_folder: dict[str | None, dict[str, int]] = defaultdict(dict)
        for file_id, size in matched_df.select("file.*").distinct().collect():
            folder_id = file_id.rpartition("/")[0]
            sizes_by_folder[folder_id if folder_id in parts else None][file_id] = size
        affected_parts = []
        for folder_id, file_sizes in sizes_by_folder.items():
            part, size = parts[folder_id], sum(file_sizes.values())
            affected_parts.append(part._replace(files=len(file_sizes), size=size))
            parts[folder_id] = part._replace(
                files=part.files - len(file_sizes),
                size=part.size - size,
                replaced=[*part.replaced, *file_sizes],
            )
        self._update(table, parts=[part for part in parts.values() if part.files])
        file_ids = [
            file_id for file_sizes in sizes_by_folder.values() for file_id in file_sizes
        ]
        return self._read_for_rewrite(
            table, affected_parts, is_in(_FILE_ID_EXPR, file_ids)
        )

    def _add_parts(self, table: Table, new_parts: list[Part]) -> None:
        """Add parts to the table, first running size-tiered compaction to limit the part count."""
        parts_by_tier = defaultdict(list)
        for part in self._parts(table):
            size_tier = (
                max(part.size, self.warehouse.small_file_bytes).bit_length() // 4
            )
            parts_by_tier[part.platform_id, size_tier].append(part)
        existing_parts = []
        for parts in parts_by_tier.values():
            if len(parts) >= _MAX_SIMILAR_PARTS:
                df = self.warehouse.read_parts(table, parts)
                parts = self._write(table, _cluster_rows(table, df))
            existing_parts += parts
        self._update(table, parts=existing_parts + new_parts)

    def _read_for_rewrite(
        self, table: Table, parts: list[Part], predicate: Column | None = None
    ) -> DataFrame:
        """Read parts, repartitioning to one task per MB if there would be too few or too many.

        Spark does not split a scan of a few megabytes, but a single task takes seconds to write
        it. Conversely, many tiny input files would produce as many output files. ``coalesce`` is
        unsuitable for that case: an anti join is pushed below it and then runs with the reduced
        task count, however large the other side of the join is.
        """
        df = self.warehouse.read_parts(table, parts)
        df = df if predicate is None or not parts else df.filter(predicate)
        total_bytes = sum(part.size for part in parts)
        num_partitions = total_bytes // _MEGABYTE + 1
        too_few_tasks = num_partitions > 1 and total_bytes < SMALL_FILE_BYTES
        too_many_files = (
            sum(part.files for part in parts) >= num_partitions + _SPARE_FILES
        )
        return df.repartition(num_partitions) if too_few_tasks or too_many_files else df

    def _write(
        self, table: Table, df: DataFrame, has_new_ids: bool = True
    ) -> list[Part]:
        root = self.warehouse.folder
        write_dir = f"{table.name}/{self.version}-{uuid.uuid4().hex}"
        df = table.conform(df)
        max_id = self._listing(table).highest_id
        observation = Observation()
        if track_max_id := has_new_ids and max_id is not None:
            df = df.observe(observation, F.max(table.id_column).alias("highest"))
        # Partition by a copy of platform_id so that the data files keep the original column.
        partition_cols = ["platform"] if table.by_platform else []
        df = df.withColumn("platform", col("platform_id")) if partition_cols else df
        writer = df.write
        if table.sort_by:
            writer = df.sortWithinPartitions(*partition_cols, *table.sort_by).write
            writer = writer.option("parquet.block.size", _SORTED_ROW_GROUP_BYTES)
        writer.parquet(root.child(write_dir), partitionBy=partition_cols or None)
        if track_max_id:
            self._update(table, highest_id=max(max_id, observation.get["highest"] or 0))
        paths = self.warehouse.part_paths(write_dir)
        parts = (
            Part(path, _parse_platform_id(path), *root.measure(path)) for path in paths
        )
        return [part for part in parts if part.files]


def _cluster_rows(table: Table, df: DataFrame) -> DataFrame:
    """Range-partition by the sort columns, or rebalance if the table has none.

    The id column breaks ties so that rows with a null timestamp do not cause skew.
    """
    if not table.sort_by:
        return df.hint("rebalance")
    partition_cols = ["platform_id"] if table.by_platform else []
    return df.repartitionByRange(*partition_cols, *table.sort_by, table.id_column)


def _filter_parts_by_platform(
    parts: Sequence[Part], platform_ids: Collection[int] | None
) -> Sequence[Part]:
    if platform_ids is None:
        return parts
    return [part for part in parts if part.platform_id in (None, *platform_ids)]


def _parse_platform_id(path: str) -> int | None:
    value = path.partition("/platform=")[2]
    return int(value) if value.lstrip("-").isdigit() else None


def _is_external_part(part: Part) -> bool:
    return ":" in part.path


def _folder_id(part: Part) -> str | None:
    """Return the directory prefix of the part's file ids, or None for an external part."""
    return None if _is_external_part(part) else "/".join(part.path.split("/")[-2:])


def _version_file_path(version: int) -> str:
    return f"versions/{version:010d}.json"
