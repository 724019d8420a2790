"""Reduce order-dependent mentions to those that can change state, and partition them into slices.

Mentions can affect each other only if shared external ids link their names into one connected
component, called a *name group*. Within a group, a *run* is a sequence of consecutive mentions with
the same name and external id. Only its first mention, the *head*, has to be replayed: the other
outcomes are derived from the head's.

Groups are hash-partitioned into independent *lanes*. A group with too many heads for one task is
split across several *slices* of its lane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from dishlake.frames import skew_safe_join
from dishlake.functions.expressions import present
from dishlake.operators.components import label_aliases
from dishlake.operators.identity import (
    EXTERNAL_KEY_COLUMNS,
    NAME_KEY_COLUMNS,
    NAME_AND_EXTERNAL_ID_COLUMNS,
)
from dishlake.operators.identity.slices import BY_EXTERNAL_ID, BY_NAME, NAME_CONFLICT
from dishlake.sources.scratch import ScratchFolder

_SLICES_PER_LANE = 2**32
_SEGMENT_KEY = ["name_group", "stretch"]


def slice_lane() -> Column:
    return expr(f"slice DIV {_SLICES_PER_LANE}")


def slice_index_in_lane() -> Column:
    return col("slice") % _SLICES_PER_LANE


def is_run_head() -> Column:
    return col("seq") == col("head_seq")


def assign_runs(
    df: DataFrame, split_by_file: bool, rows_per_slice: int, scratch: ScratchFolder
) -> DataFrame:
    """Add ``name_group``, ``stretch`` and ``head_seq`` to mentions and stored restaurants.

    ``stretch`` is a segment of ``rows_per_slice`` sequence numbers. Stored restaurants have no
    ``seq``, and their segments sort before all others. Runs end at segment boundaries, which bounds
    the size of each window partition even for a skewed restaurant. With ``split_by_file``, runs
    also end at file boundaries, because a file may be rolled back.
    """
    node = concat_ws(":", *NAME_KEY_COLUMNS).alias("node")
    link = concat_ws(":", *EXTERNAL_KEY_COLUMNS).alias("link")
    labels_df = label_aliases(
        df.filter(present(*NAME_AND_EXTERNAL_ID_COLUMNS)).select(node, link).distinct(),
        scratch,
    )
    segment = expr(
        f"coalesce(seq DIV {rows_per_slice}, -1 - abs(restaurant_id DIV {rows_per_slice}))"
    )
    grouped_df = skew_safe_join(df.select("*", node), labels_df, "node", "left").select(
        *df.columns,
        coalesce("label", "node").alias("name_group"),
        segment.alias("stretch"),
    )

    window = Window.partitionBy(*_SEGMENT_KEY).orderBy("seq")
    run_key = struct(
        *NAME_AND_EXTERNAL_ID_COLUMNS, *(["file_id"] if split_by_file else [])
    )
    run_start_seq = when(~run_key.eqNullSafe(lag(run_key).over(window)), col("seq"))
    runs_df = grouped_df.withColumn("head_seq", run_start_seq)
    return runs_df.withColumn("head_seq", F.max("head_seq").over(window))


def assign_head_slices(
    runs_df: DataFrame, num_lanes: int, rows_per_slice: int
) -> DataFrame:
    """Return run heads and stored restaurants with their ``slice``, assigning stored rows first."""
    heads_df = runs_df.filter(col("seq").isNull() | is_run_head())
    running_count = F.sum("count").over(
        Window.partitionBy("name_group").orderBy("stretch")
    )
    lane = pmod(xxhash64("name_group"), lit(num_lanes))
    slice_id = lane * _SLICES_PER_LANE + floor(
        (running_count - col("count")) / rows_per_slice
    )
    slices_df = (
        heads_df.groupBy(*_SEGMENT_KEY)
        .count()
        .select(*_SEGMENT_KEY, slice_id.alias("slice"))
    )
    return heads_df.join(slices_df, _SEGMENT_KEY)


def propagate_head_outcomes(
    mentions_df: DataFrame, head_outcomes_df: DataFrame
) -> DataFrame:
    """Return the mentions whose run head has an outcome, with ``action`` and ``restaurant_id``.

    A conflict leaves the state unchanged, so the rest of the run conflicts too. Otherwise the rest
    of the run matches the head's restaurant, by external id if present and otherwise by name.
    """
    action = (
        when(is_run_head() | (col("action") == NAME_CONFLICT), col("action"))
        .when(col("external_id").isNotNull(), BY_EXTERNAL_ID)
        .otherwise(BY_NAME)
    )
    heads_df = head_outcomes_df.withColumnRenamed("seq", "head_seq")
    return mentions_df.join(heads_df, "head_seq").withColumn("action", action)
