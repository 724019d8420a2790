"""Maintain SCD Type 2 order history, so that values overwritten by corrections stay queryable."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from dishlake.plans.store import get_matching_stored_rows
from dishlake.reports.common import with_restaurant_name
from dishlake.schema import (
    ORDER_KEY,
    ORDER_VALUE_TYPES,
    ORDERS,
    RESTAURANTS,
    define_table,
)
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Transaction, Warehouse

# ``file_id`` and ``line_no`` identify a version's source line; both are null if it was backfilled.
ORDER_VERSIONS = define_table(
    "order_versions",
    platform_id="bigint",
    platform_order_id="string",
    version_no="bigint",
    file_id="bigint",
    line_no="bigint",
    valid_from="timestamp_ntz",
    valid_to="timestamp_ntz",
    is_current="boolean",
    restaurant_name="string",
    **ORDER_VALUE_TYPES,
).stored_by("platform_order_id", "version_no", platform=True)

SEGMENT_ROWS = 500_000
_TRACKED_COLUMNS = ("restaurant_name", *ORDER_VALUE_TYPES)


def initialize_history(warehouse: Warehouse) -> None:
    """Backfill each stored order as version 1, valid from the time it was loaded."""
    orders = with_restaurant_name(warehouse.read(ORDERS), warehouse.read(RESTAURANTS))
    version_columns = {
        "version_no": lit(1),
        "valid_from": col("created_at"),
        "is_current": lit(True),
    }
    null_columns = dict.fromkeys(("file_id", "line_no", "valid_to"), lit(None))
    with warehouse.change() as txn:
        txn.replace(ORDER_VERSIONS, orders.withColumns(version_columns | null_columns))


def record_versions(
    txn: Transaction,
    incoming: DataFrame,
    platform_ids: Collection[int],
    scratch: ScratchFolder,
    segment_rows: int = SEGMENT_ROWS,
) -> None:
    """Insert a version for each incoming row that changes an order, and close the previous one.

    ``incoming`` must have ``valid_from`` and a positive ``seq`` in load order. Only the files that
    contain the current version of an incoming order are rewritten.
    """
    stored = txn.locate(ORDER_VERSIONS, platform_ids).filter("is_current")
    current, current_count = scratch.keep_counted(
        get_matching_stored_rows(stored, incoming, ORDER_KEY), "current"
    )
    baseline = current.drop("file").withColumn("seq", lit(0))
    versions = _build_versions(
        baseline.unionByName(incoming, allowMissingColumns=True), segment_rows
    )
    txn.upsert(
        ORDER_VERSIONS,
        versions,
        current.select(*ORDER_KEY, "version_no", "file"),
        current_count,
    )


def _build_versions(df: DataFrame, segment_rows: int) -> DataFrame:
    """Return the rows that start a version, with their version numbers and validity intervals.

    An order's rows are compared in segments of bounded size, so a skewed key such as a placeholder
    ID is spread across tasks. Only per-segment summaries are compared across segment boundaries.
    """
    segment_key = [*ORDER_KEY, "stretch"]
    segment_window = Window.partitionBy(*segment_key).orderBy("seq")
    # Wrap ``valid_from`` in a struct to distinguish a null timestamp from having no next version.
    tracked_values = struct(*_TRACKED_COLUMNS)
    version_start = struct("valid_from")
    flagged = df.withColumn("stretch", expr(f"seq DIV {segment_rows}")).withColumn(
        "differs", tracked_values != lag(tracked_values).over(segment_window)
    )

    order_window = Window.partitionBy(*ORDER_KEY).orderBy("stretch")
    order_window_desc = Window.partitionBy(*ORDER_KEY).orderBy(desc("stretch"))
    version_count = col("inner_versions") + col("first_differs").cast("bigint")
    first_row_changed = ~col("first.values").eqNullSafe(lag("last").over(order_window))
    first_version_start = expr("IF(first_differs, first.since, inner_since)")
    segment_summaries = (
        flagged.groupBy(*segment_key)
        .agg(
            min_by(
                struct(tracked_values.alias("values"), version_start.alias("since")),
                "seq",
            ).alias("first"),
            max_by(tracked_values, "seq").alias("last"),
            count_if("differs").alias("inner_versions"),
            min_by(version_start, when(col("differs"), col("seq"))).alias(
                "inner_since"
            ),
            coalesce(F.max("version_no") - 1, lit(0)).alias("closed"),
        )
        .withColumn("first_differs", first_row_changed)
        .select(
            *segment_key,
            "first_differs",
            (
                F.sum(version_count + col("closed")).over(order_window) - version_count
            ).alias("earlier"),
            last(first_version_start, ignorenulls=True)
            .over(order_window_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_since"),
        )
    )
    next_version_start = coalesce(
        lead(version_start).over(segment_window), "next_since"
    )
    versions = flagged.join(segment_summaries, segment_key).filter(
        coalesce("differs", "first_differs")
    )
    return versions.withColumns(
        {
            "version_no": col("earlier") + row_number().over(segment_window),
            "valid_to": next_version_start["valid_from"],
            "is_current": next_version_start.isNull(),
        }
    )
