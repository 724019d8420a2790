"""Block nested-loop join helpers for comparing a query set with all rows in bounded blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from dishlake.frames import repartition_across_cores


def hash_to_block(num_blocks: Column | int, *keys: str) -> Column:
    """Assign each row to one of ``num_blocks`` blocks by hashing its keys."""
    return pmod(xxhash64(*keys), lit(num_blocks)).cast("int")


def replicate_to_blocks(num_blocks: Column | int) -> Column:
    """Replicate each row once per block on the other side of the join."""
    return explode(sequence(lit(0), lit(num_blocks).cast("int") - 1))


def cogroup_blocks(
    left_df: DataFrame, right_df: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup both sides by key, repartitioning across cores since pairwise work is CPU-heavy."""
    return (
        repartition_across_cores(left_df, *keys)
        .groupBy(*keys)
        .cogroup(repartition_across_cores(right_df, *keys).groupBy(*keys))
    )
