"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishlake.schema import PLATFORMS, WAREHOUSE_TABLES, Table
from dishlake.session import build_session
from dishlake.sources.archive import EXPORT_ARCHIVE
from dishlake.sources.feeds import FEEDS, Feed
from dishlake.sources.tables import table_path

ALL_TABLES = (*WAREHOUSE_TABLES, EXPORT_ARCHIVE, *(feed.table for feed in FEEDS))


def local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST to expose time-zone-dependent behaviour."""
    spark = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_records(data_dir: str, table: Table) -> list[dict]:
    """Read a table's rows without Spark, sorted by ID."""
    return (
        pq.read_table(table_path(data_dir, table)).sort_by(table.id_column).to_pylist()
    )


def get_platform_id(data_dir: str, feed: Feed) -> int:
    ids_by_name = {
        row["platform_name"]: row["platform_id"]
        for row in read_stored_records(data_dir, PLATFORMS)
    }
    return ids_by_name[feed.definition.platform]


def arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.ddl))
    )


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        table_data = arrow_table(table, rows_by_table.pop(table.name, ()))
        pq.write_table(table_data, table_path(data_dir, table))
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(data_dir)


def query_records(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert rows match on ``actual_df``'s columns in any order, with doubles to 12 significant digits."""

    def count_rows(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple(_normalize_value(row[name]) for name in columns) for row in rows
        )

    columns = actual_df.columns
    actual_counts = count_rows(records(actual_df))
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{columns}\n{len(unexpected)} unexpected: {sorted(unexpected, key=repr)[:4]}"
        f"\n{len(missing)} lacking: {sorted(missing, key=repr)[:4]}"
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
