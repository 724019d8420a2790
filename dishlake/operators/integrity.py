"""Audit the warehouse's foreign key and unique constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from dishlake.frames import skew_safe_join, union_all
from dishlake.functions.expressions import present
from dishlake.schema import (
    CONTENT_KEY,
    FILE_LEDGER,
    INTEGRATIONS,
    JOBS,
    ORDER_KEY,
    ORDERS,
    PLATFORMS,
    RATING_KEY,
    RATINGS,
    RESTAURANTS,
    Table,
)

# A column named after one of these tables' id columns is a foreign key to that table.
PARENT_TABLES = (PLATFORMS, RESTAURANTS, INTEGRATIONS, JOBS)

UNIQUE_KEYS = (
    (PLATFORMS, "unique_key", ["platform_name"]),
    (INTEGRATIONS, "unique_key", ["integration_name"]),
    (RESTAURANTS, "unique_key", ["platform_id", "restaurant_name"]),
    (RESTAURANTS, "unique_external_id", ["platform_id", "external_id"]),
    (ORDERS, "unique_key", ORDER_KEY),
    (RATINGS, "unique_key", RATING_KEY),
    (FILE_LEDGER, "unique_key", CONTENT_KEY),
)


def find_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of violations per ``table_name``, ``rule_name`` and ``row_id``.

    Null keys never violate a foreign key or unique constraint.
    """
    violations_df = union_all(
        df.select(
            lit(table.name).alias("table_name"),
            lit(rule_name).alias("rule_name"),
            col(table.id_column).alias("row_id"),
        )
        for table, rule_name, df in (
            *_find_orphans(tables),
            *_find_duplicate_keys(tables),
        )
    )
    return violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("row_count")
    )


def _find_orphans(
    tables: Mapping[Table, DataFrame],
) -> Iterator[tuple[Table, str, DataFrame]]:
    for table, df in tables.items():
        for parent in PARENT_TABLES:
            foreign_key = parent.id_column
            if foreign_key in table.columns[1:]:
                child_df = df.filter(present(foreign_key))
                yield table, foreign_key, child_df.join(
                    tables[parent], foreign_key, "left_anti"
                )


def _find_duplicate_keys(
    tables: Mapping[Table, DataFrame],
) -> Iterator[tuple[Table, str, DataFrame]]:
    for table, rule_name, key_columns in UNIQUE_KEYS:
        non_null_df = tables[table].filter(present(*key_columns))
        duplicate_keys_df = (
            non_null_df.groupBy(*key_columns).count().filter(col("count") > 1)
        )
        yield table, rule_name, skew_safe_join(
            non_null_df, duplicate_keys_df, key_columns
        )
