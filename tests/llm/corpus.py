"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dishlake.sources.tables import create_literal_df

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row size key lot lane start taken target weight block piece part batch document bytes node"
    " fingerprint component_id place score count chunk found spans dims rank payload record_id"
).split() + ["a.b"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(create_literal_df(spark, list(rows), ddl))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def read_parquet_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_tuples(query: str, data_dir: str, table_name: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        return sorted(conn.sql(query).fetchall(), key=repr)


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    records = df.toArrow().to_pylist()
    assert len({row[id_col] for row in records}) == len(records)
    return {row[id_col]: row for row in records}


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
