"""Partition orders by year, so that single-year queries benefit from partition pruning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

from dishlake.sources.filesystem import escape_glob

PARTITIONED_YEARS = (2024, 2025, 2026)
DEFAULT_PARTITION = "orders_default"


def write_orders_by_year(
    orders: DataFrame, path: str, years: Sequence[int] = PARTITIONED_YEARS
) -> DataFrame:
    """Write the orders to a new directory, partitioned by ``partition_name``, and read them back.

    Null timestamps and unlisted years go to the default partition. Each task writes its own files
    to each partition: repartitioning by year first would shuffle the table into one task per year.
    """
    year = F.year("order_datetime")
    partition_name = when(year.isin(*years), concat(lit("orders_"), year)).otherwise(
        DEFAULT_PARTITION
    )
    with_partition = orders.withColumn("partition_name", partition_name)
    with_partition.write.partitionBy("partition_name").parquet(path)
    return orders.sparkSession.read.schema(with_partition.schema).parquet(
        escape_glob(path)
    )
