"""Incrementally maintained reports over streams with duplicate, updated and out-of-order rows.

A streaming aggregation cannot retract an order's contribution when the order moves to another day,
so each report maintains three tables: the versions of each order or review, the totals per group,
and the report itself. Each micro-batch updates the totals by the delta between the old and new
versions of the affected rows. State is stored in Parquet, so it can exceed executor memory and disk.

The versions table is append-only and sorted by a hash bucket of the key. Each batch looks up its
keys once, and the scan skips files and row groups that contain none of the batch's buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dishlake.concurrency import run_concurrently
from dishlake.functions.expressions import is_in
from dishlake.operators.summaries import IncrementalAggregate
from dishlake.schema import Table
from dishlake.sources.feeds import Feed
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Transaction, Warehouse
from dishlake.streaming.batches import start_batch_writer

_NUM_BUCKETS = 4096


@dataclass(frozen=True)
class LiveReport:
    """A report table that is updated incrementally from a stream of ``feed`` rows.

    ``observe`` transforms feed rows into versions of detail rows. ``reconcile`` returns the
    aggregate expressions that reduce the versions of each ``key`` to one row; they must be
    insensitive to order and duplicates. ``present`` transforms the totals into report rows.
    """

    feed: Feed
    details: Table
    key: list[str]
    observe: Callable[[DataFrame], DataFrame]
    reconcile: Callable[[], dict[str, Column]]
    summary: IncrementalAggregate
    report: Table
    present: Callable[[DataFrame], DataFrame]

    def start(
        self, stream_df: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        return start_batch_writer(
            stream_df, warehouse, self.report.name, self.apply, interval
        )

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the versions, totals and report tables."""
        spark = txn.warehouse.spark
        with ScratchFolder(spark, self.report.name) as scratch:
            incoming_df, metrics = scratch.keep_measured(
                self._reconciled(self.observe(batch_df)),
                "incoming",
                buckets=collect_set("bucket"),
            )
            before_df = scratch.keep(
                self.stored_versions(txn, incoming_df, metrics["buckets"]), "before"
            )
            delta_df = self.summary.difference(
                before_df, self._reconciled(before_df.unionByName(incoming_df))
            )
            run_concurrently(
                spark,
                lambda: txn.append(self.versions, incoming_df),
                lambda: self._update_groups(txn, scratch.keep(delta_df, "net")),
            )

    @property
    def versions(self) -> Table:
        """The table that stores detail rows, with one row per key per micro-batch it appeared in."""
        bucketed_table = replace(
            self.details, types={**self.details.types, "bucket": "bigint"}
        )
        return bucketed_table.stored_by("bucket")

    def stored_versions(
        self, txn: Transaction, keys_df: DataFrame, buckets: list[int]
    ) -> DataFrame:
        """Return the current detail row for each key. All keys must hash to one of ``buckets``."""
        stored_df = txn.read(self.versions).filter(is_in("bucket", buckets))
        return self._reconciled(stored_df.join(keys_df, self.key, "left_semi"))

    def _update_groups(self, txn: Transaction, delta_df: DataFrame) -> None:
        groups_df = delta_df.select(*self.summary.group)
        stored_df = txn.read(self.summary.table).join(
            groups_df, groups_df.columns, "left_semi"
        )
        totals_df = self.summary.updated(stored_df, delta_df)
        run_concurrently(
            txn.warehouse.spark,
            lambda: txn.replace_keys(self.summary.table, groups_df, totals_df),
            lambda: txn.replace_keys(self.report, groups_df, self.present(totals_df)),
        )

    def _reconciled(self, versions_df: DataFrame) -> DataFrame:
        aggregates = (expr.alias(name) for name, expr in self.reconcile().items())
        details_df = self.details.conform(
            versions_df.groupBy(*self.key).agg(*aggregates)
        )
        return details_df.withColumn(
            "bucket", pmod(xxhash64(*self.key), lit(_NUM_BUCKETS))
        )
