"""DataFrame helpers for controlling parallelism and avoiding recomputation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, struct

from dishlake.functions.expressions import let

_SINGLE_SPLIT_BYTES = 4 * 2**20


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks, one per core.

    A cluster may still scale up, so outside local mode this is at least the shuffle partition count.
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition small but expensive rows, such as paths of files to read, across all cores.

    The partition count is explicit because AQE would otherwise coalesce such small partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame that is small enough for Spark to scan in a single task.

    Use before expensive per-row work. Larger inputs get their parallelism from their input splits
    and are not shuffled.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        repartition_across_cores(df, *keys)
        if int(str(size_bytes)) <= _SINGLE_SPLIT_BYTES
        else df
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Block predicate pushdown past this projection, without a shuffle or a write.

    The optimizer pushes a filter down by inlining every expression it depends on. For a validation
    predicate over all cells of a row, that would evaluate each conversion many times.
    """
    return df.select(inline(array(struct("*"))))


def wide_select(df: DataFrame, first_col: str, *columns: Column | str) -> DataFrame:
    """Select a large number of expressions, compiled separately into small methods.

    Whole-stage codegen would fuse them into one method that is too large to JIT-compile and runs at
    half the speed. Adding a lambda excludes the projection from whole-stage codegen.
    """
    return df.select(let(first_col, lambda x: x).alias(first_col), *columns)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and the next
    operator doesn't rely on the join's output partitioning. An aggregation on the same key, before
    or after the join, would prevent the split, so the partitioning is hidden in both places.
    """
    key_col = join_key if isinstance(join_key, str) else join_key[0]

    def hide_partitioning(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(key_col, explode(array(key_col)))

    return hide_partitioning(df.join(hide_partitioning(lookup_df), join_key, how))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the next join is broadcast via the driver.

    Spark estimates each side's size from its compressed source files and assumes that ``explode``
    adds no rows, so it could broadcast gigabytes that were expanded from a few megabytes.
    """
    return df.hint("merge")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
