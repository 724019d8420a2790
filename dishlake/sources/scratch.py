"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
import re
import tempfile
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dishlake.errors import ConfigurationError
from dishlake.sources.filesystem import Folder, OwnedFolder, escape_glob

_MAX_PROBES = 64


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    is_local_mode = re.fullmatch(r"local(\[.*\])?", sc.master)
    if checkpoint_dir:
        if not is_local_mode:
            require_shared_storage(spark, checkpoint_dir)
        return checkpoint_dir
    if not is_local_mode:
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dishlake-"))
    return sc.getCheckpointDir()


@cache
def require_shared_storage(spark: SparkSession, path: str) -> None:
    """Raise for a ``file:`` path unless executors can read it, as with a network mount."""
    if not Folder(spark, path).path.startswith("file:"):
        return
    probe_folder = OwnedFolder(spark, path, "probes")
    try:
        for i in range(min(spark.sparkContext.defaultParallelism, _MAX_PROBES)):
            probe_folder.create_text(str(i), "seen")
        spark.read.option("ignoreMissingFiles", False).text(
            escape_glob(probe_folder.path)
        ).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise ConfigurationError(
            f"executors don't share spark.checkpoint.dir {path}"
        ) from error
    finally:
        probe_folder.remove()


class ScratchFolder:
    """A per-job scratch folder under the shared checkpoint directory.

    When used as a context manager, the folder is deleted on exit. Otherwise it is retained,
    because lazily evaluated DataFrames still read from it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = OwnedFolder(spark, get_shared_folder(spark), label)
        self._numbers = itertools.count(1)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def new_path(self, label: str) -> str:
        return self._folder.child(f"{next(self._numbers)}-{label}")

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back.

        Unlike an RDD checkpoint, Parquet allows column pruning downstream and gives the planner
        accurate size statistics for joins.
        """
        return self.append(rows, self.new_path(label))

    def append(self, rows: DataFrame, path: str) -> DataFrame:
        """Append rows to the table at a path from ``new_path`` and return the full table."""
        rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def keep_measured(
        self, rows: DataFrame, label: str, /, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize like ``keep`` and also return the metrics observed during the write."""
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        return (
            self.keep(rows.observe(observation, *metric_cols), label),
            observation.get,
        )

    def keep_counted(self, rows: DataFrame, label: str) -> tuple[DataFrame, int]:
        materialized_df, metrics = self.keep_measured(rows, label, row_count=count("*"))
        return materialized_df, metrics["row_count"]
