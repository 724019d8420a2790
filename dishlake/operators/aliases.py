"""Group restaurant names linked by shared external ids to reveal renames and id collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from dishlake.frames import skew_safe_join
from dishlake.functions.expressions import present
from dishlake.operators.components import MAX_EDGES_PER_TASK, label_aliases
from dishlake.sources.scratch import ScratchFolder


def group_aliases(
    pairs: DataFrame,
    scratch: ScratchFolder,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Group one platform's ``restaurant_name`` values linked transitively by ``external_id``.

    Return each name with its group's smallest name and distinct name and external id counts.
    """
    distinct_pairs = (
        pairs.select("restaurant_name", "external_id").toDF("node", "link").distinct()
    )
    links = scratch.keep(distinct_pairs.filter(present("node")), "links")
    labels = label_aliases(links.filter(present("link")), scratch, max_edges_per_task)
    labelled = links.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    labelled = scratch.keep(labelled, "labelled")
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group_name"),
        count_distinct("node").alias("name_count"),
        count_distinct("link").alias("external_id_count"),
    )
    names = labelled.select(col("node").alias("restaurant_name"), "label").distinct()
    return skew_safe_join(names, groups, "label").drop("label")
