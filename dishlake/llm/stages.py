"""Run a corpus pipeline with per-stage checkpoints, so that an interrupted run can be resumed.

Each stage attempt writes its own table, followed by a commit marker that records the table's
location. Stages that already have a marker are skipped. Nothing is overwritten or deleted, and
uncommitted tables are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dishlake.errors import ConfigurationError
from dishlake.sources.filesystem import Folder, escape_glob

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The output of a stage: the ``path`` of its Parquet table and that table's ``rows``."""

    name: str
    path: str
    row_count: int
    rows: DataFrame


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Apply the named stages in turn to ``documents.parquet``, except those finished in ``output``.

    An output that was begun for another ``data_dir`` or with stages of other names is refused.
    Changes to the tables' content or a stage's settings go unnoticed, and need a new output.
    """
    input_folder = Folder(spark, data_dir)
    output_folder = Folder(spark, output_dir)
    docs = spark.read.parquet(escape_glob(input_folder.child("documents.parquet")))
    results = []
    for stage_number, (name, stage) in enumerate(stages, 1):
        marker_name = f"stage-{stage_number}.json"
        if not output_folder.exists(marker_name):
            table_name = f"{stage_number}-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(output_folder.child(table_name))
            marker = {"name": name, "input": input_folder.path, "table": table_name}
            output_folder.create_text(marker_name, json.dumps(marker))
        marker = json.loads(output_folder.read_text(marker_name))
        if (marker["name"], marker["input"]) != (name, input_folder.path):
            raise ConfigurationError(
                f"{output_dir} holds the {marker['name']} of {marker['input']}"
            )
        path = output_folder.child(marker["table"])
        docs = spark.read.parquet(escape_glob(path))
        results.append(StageResult(name, path, docs.count(), docs))
    return results
