"""Load a raw feed into the warehouse and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit, struct, to_json

from dishlake.concurrency import run_concurrently
from dishlake.integrations.model import Integration
from dishlake.operators import staging
from dishlake.operators.identity.resolver import (
    Resolution,
    RestaurantResolver,
    extract_mentions,
)
from dishlake.operators.numbering import materialize_with_seq
from dishlake.operators.outcomes import get_rejected_rows
from dishlake.plans.store import build_table_writers
from dishlake.schema import PLATFORMS, RESTAURANTS, define_table
from dishlake.session import limit_broadcast_size
from dishlake.sources.feeds import Feed
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# ``raw_row`` holds the raw values as a JSON object, so that all feeds can share one table.
QUARANTINED_ROWS = define_table(
    "quarantined_rows",
    feed="string",
    row_seq="bigint",
    reason="string",
    faulty_columns="string",
    raw_row="string",
)


@dataclass(frozen=True)
class FeedCounts:
    """Row counts by outcome. Together they add up to the feed's total row count."""

    processed: int
    skipped: int
    quarantined: int


@dataclass(frozen=True)
class FeedBatch:
    """Staged feed rows with their restaurants resolved, ready to be written."""

    feed: Feed
    integration: Integration
    rows: DataFrame
    staged: DataFrame
    resolution: Resolution
    counts: FeedCounts
    scratch: ScratchFolder

    @classmethod
    def prepare(
        cls,
        warehouse: Warehouse,
        feed: Feed,
        raw_df: DataFrame,
        scratch: ScratchFolder,
        integration: Integration | None = None,
    ) -> FeedBatch:
        """Stage ``raw_df`` using ``integration``, which defaults to the feed's built-in mapping."""
        integration = integration or feed.integration(
            feed.platform_id(warehouse.read(PLATFORMS))
        )
        metric_exprs = {
            "loadable": count_if(staging.is_loadable()),
            "bad": count_if(staging.is_invalid()),
        }
        converted = staging.prepare_for_storage(
            staging.stage_feed(raw_df, feed, integration)
        )
        (staged, metrics), resolver = run_concurrently(
            warehouse.spark,
            lambda: materialize_with_seq(converted, "row_seq", scratch, **metric_exprs),
            lambda: RestaurantResolver(warehouse.read(RESTAURANTS), scratch),
        )
        with limit_broadcast_size(warehouse.spark):
            if any(
                rule.target == "restaurant_external_id" for rule in integration.rules
            ):
                resolution = resolver.resolve(extract_mentions(staged))
                conflict_count = resolution.conflicts.count()
            else:
                resolution, conflict_count = (
                    resolver.resolve_uncontested(extract_mentions(staged)),
                    0,
                )
        counts = FeedCounts(
            processed=metrics["loadable"] - conflict_count,
            skipped=metrics["row_count"] - metrics["loadable"] - metrics["bad"],
            quarantined=metrics["bad"] + conflict_count,
        )
        log.info("%s: %s", feed.name, counts)
        return cls(feed, integration, raw_df, staged, resolution, counts, scratch)

    def write(self, txn: Transaction, *extra_writers: Callable[[], None]) -> None:
        """Merge valid rows, quarantine rejected rows and run any ``extra_writers``, concurrently."""
        spark = txn.warehouse.spark
        integrations = [self.integration]
        writers = build_table_writers(
            txn, self.staged, self.resolution, integrations, self.scratch
        )
        with limit_broadcast_size(spark):
            run_concurrently(
                spark, *writers, lambda: self._quarantine(txn), *extra_writers
            )

    def _quarantine(self, txn: Transaction) -> None:
        """Append rejected rows with their raw values, skipping any that are already quarantined."""
        rejected = get_rejected_rows(self.staged, self.resolution.conflicts)
        rejected_raw = self.rows.join(
            rejected.select("row_seq", "reason", "faulty_columns"), "row_seq"
        )
        raw_row = to_json(struct(*self.feed.cell_columns))
        records = rejected_raw.withColumns(
            {"feed": lit(self.feed.name), "raw_row": raw_row}
        )
        dedup_key = ["feed", "row_seq", "reason", "raw_row"]
        new_records = records.join(txn.read(QUARANTINED_ROWS), dedup_key, "left_anti")
        txn.append(QUARANTINED_ROWS, new_records)


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    raw_df: DataFrame,
    integration: Integration | None = None,
) -> FeedCounts:
    """Load ``raw_df`` in ``row_seq`` order and commit all tables in one transaction."""
    with ScratchFolder(warehouse.spark, "feed") as scratch, warehouse.change() as txn:
        batch = FeedBatch.prepare(warehouse, feed, raw_df, scratch, integration)
        batch.write(txn)
    return batch.counts
