"""Input readers and output projections shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from dishlake.integrations.model import Integration, collect_active_integrations
from dishlake.operators.binding import assign_integrations
from dishlake.operators.mapping import ColumnMapper
from dishlake.operators.numbering import with_line_seq
from dishlake.operators.staging import (
    RATING_VALUE_COLUMNS,
    prepare_for_storage,
    stage_rows,
)
from dishlake.reports.common import get_listed_restaurants, with_restaurant_name
from dishlake.schema import (
    INTEGRATIONS,
    ORDER_KEY,
    ORDER_VALUE_TYPES,
    ORDERS,
    PLATFORMS,
    RATING_KEY,
    RATINGS,
    RESTAURANTS,
    Table,
)
from dishlake.sources.archive import (
    EXPORT_ARCHIVE,
    inspect_archive,
    read_archived_lines,
    unpack_archive,
)
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import read_table, read_tables
from dishlake.sources.warehouse import Warehouse


def read_listed_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_listed_restaurants(*read_tables(spark, data_dir, RESTAURANTS, PLATFORMS))


def read_active_integrations(
    spark: SparkSession, data_dir: str
) -> tuple[Integration, ...]:
    return collect_active_integrations(read_table(spark, data_dir, INTEGRATIONS))


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspect_archive(read_table(spark, data_dir, EXPORT_ARCHIVE))


def unpack_and_list_exports(data_dir: str, scratch: ScratchFolder) -> DataFrame:
    """Unpack the archived exports into a scratch directory, and return the file listing."""
    archive = read_table(scratch.spark, data_dir, EXPORT_ARCHIVE)
    return unpack_archive(archive, scratch.new_path("exports"), scratch)


def read_mapped_lines(
    spark: SparkSession,
    data_dir: str,
    prune_integration: Callable[
        [Integration], Integration | None
    ] = lambda integration: integration,
) -> tuple[DataFrame, ColumnMapper]:
    """Read the archived exports that match an integration, and apply its column mapping.

    ``prune_integration`` reduces an integration to what a job needs, or returns None to exclude
    its files.
    """
    integrations = read_active_integrations(spark, data_dir)
    mapper = ColumnMapper.of(*filter(None, map(prune_integration, integrations)))
    is_selected = col("integration_id").isin(
        [i.integration_id for i in mapper.integrations]
    )
    files = assign_integrations(
        read_archived_files(spark, data_dir), integrations
    ).filter(is_selected)
    return mapper.map_files(files, read_archived_lines), mapper


def read_staged_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the staged lines of all exports, or of those whose integration writes to ``target``."""

    def filter_by_target(integration: Integration) -> Integration | None:
        return integration if target in (None, *integration.target_tables) else None

    return stage_rows(
        *read_mapped_lines(spark, data_dir, filter_by_target), "file_id", "line_no"
    )


def read_loadable_lines(
    data_dir: str, target: str, table: Table, scratch: ScratchFolder
) -> tuple[DataFrame, list[int]]:
    """Return the lines for ``target``, with ``seq`` and table columns, and their platform ids."""
    staged = prepare_for_storage(
        read_staged_lines(scratch.spark, data_dir, target)
    ).filter(f"to_{target}")
    columns = (
        name
        for name in staged.columns
        if name in ("file_id", "line_no", *table.columns)
    )
    lines, metrics = scratch.keep_measured(
        staged.select(*columns), "lines", platform_ids=collect_set("platform_id")
    )
    return with_line_seq(lines), metrics["platform_ids"]


def existing_row_id(stored: DataFrame, table: Table) -> Column:
    """Return a row's pre-load id, or null if it is new. Ids are stable, and new ids are higher."""
    row_id = col(table.id_column)
    is_existing = row_id <= stored.agg(F.max(table.id_column)).scalar()
    return when(is_existing, row_id).alias(f"stored_{table.id_column}")


def select_order_output(orders: DataFrame, stored: DataFrame) -> DataFrame:
    return orders.select(
        *ORDER_KEY,
        existing_row_id(stored, ORDERS),
        "restaurant_name",
        *ORDER_VALUE_TYPES,
    )


def select_rating_output(ratings: DataFrame, stored: DataFrame) -> DataFrame:
    value_columns = (name for name in RATING_VALUE_COLUMNS if name not in RATING_KEY)
    return ratings.select(
        existing_row_id(stored, RATINGS), *RATING_KEY, "restaurant_name", *value_columns
    )


@dataclass(frozen=True)
class WorkingCopy:
    """An isolated warehouse for a single job, initialized from the tables in ``data_dir``."""

    data_dir: str
    scratch: ScratchFolder
    warehouse: Warehouse

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> WorkingCopy:
        scratch = ScratchFolder(spark, "working-copy")
        warehouse = Warehouse.create(
            spark, scratch.new_path("warehouse"), start_from=data_dir
        )
        return cls(data_dir, scratch, warehouse)

    def given(self, table: Table) -> DataFrame:
        return read_table(self.scratch.spark, self.data_dir, table)

    @contextmanager
    def exports(self) -> Iterator[DataFrame]:
        """Unpack the archived exports into a temporary directory, and yield the file listing."""
        with ScratchFolder(self.scratch.spark, "exports") as scratch:
            yield unpack_and_list_exports(self.data_dir, scratch)

    def orders(self, platform_id: int | None = None) -> DataFrame:
        """Return the orders for one or all platforms, with restaurant names and pre-load ids."""
        return select_order_output(self._named(ORDERS, platform_id), self.given(ORDERS))

    def ratings(self, platform_id: int | None = None) -> DataFrame:
        """Return the ratings for one or all platforms, with restaurant names and pre-load ids."""
        return select_rating_output(
            self._named(RATINGS, platform_id), self.given(RATINGS)
        )

    def _named(self, table: Table, platform_id: int | None) -> DataFrame:
        facts = self.warehouse.read(
            table, None if platform_id is None else [platform_id]
        )
        return with_restaurant_name(facts, self.warehouse.read(RESTAURANTS))
