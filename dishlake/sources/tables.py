"""Helpers for reading Parquet tables and creating small DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dishlake.schema import Table


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [
        f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in table.types.items()
    ]
    return spark.range(1).selectExpr(*columns).where(lit(False))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def highest_id(df: DataFrame, table: Table) -> int:
    """Return the maximum value of the table's ID column, or 0 if there are no positive IDs."""
    return max(df.agg(F.max(table.id_column)).first()[0] or 0, 0)
