"""Determine the outcome of each file in a load from the position of its first invalid line."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    least,
    length,
    lit,
    min_by,
    when,
)

from dishlake.frames import skew_safe_join
from dishlake.functions.expressions import present
from dishlake.operators import staging
from dishlake.operators.identity.slices import NAME_CONFLICT
from dishlake.schema import CONTENT_KEY
from dishlake.sources.exports import FIRST_DATA_LINE

EMPTY = "empty"
UNMATCHED = "unmatched"
DUPLICATE = "duplicate"
REFUSED = "refused"
FAILED = "failed"
COMPLETED = "completed"


class OnError(Enum):
    """The policy for handling a file that contains an invalid line."""

    # Fail the file at that line: earlier lines stay loaded, that line and later ones are discarded.
    STOP = "stop"
    # Fail the file and roll back all of its changes.
    ROLLBACK = "rollback"
    # Quarantine the line and load the rest of the file.
    QUARANTINE = "quarantine"


def prevalidate_files(
    bound_df: DataFrame,
    loaded_contents_df: DataFrame,
    max_path_length: int | None = None,
) -> DataFrame:
    """Add ``outcome`` where it is known without reading the file. It is null for files to attempt."""
    loaded_df = (
        loaded_contents_df.select(*CONTENT_KEY)
        .distinct()
        .withColumn("is_loaded", lit(True))
    )
    outcome = (
        when(col("header_line").isNull(), EMPTY)
        .when(col("integration_id").isNull(), UNMATCHED)
        .when(col("is_loaded"), DUPLICATE)
        .when(length("file_path") > lit(max_path_length), REFUSED)
    )
    joined_df = skew_safe_join(bound_df, loaded_df, CONTENT_KEY, "left")
    return joined_df.select(*bound_df.columns, outcome.alias("outcome"))


@dataclass(frozen=True)
class LoadAttempts:
    """The files that a load attempts, and the error policy that applies to them.

    ``files`` has ``file_id``, ``content`` (equal for duplicates), ``first_seq``, and the ``bad_seq``
    and ``bad_reason`` of the first line that fails row-level validation. Name conflicts depend on
    earlier lines and are detected later.
    """

    files: DataFrame
    on_error: OnError

    @classmethod
    def of(
        cls, attempted_df: DataFrame, lines_df: DataFrame, on_error: OnError
    ) -> LoadAttempts:
        errors_df = lines_df.filter(
            staging.is_invalid() & lit(on_error is not OnError.QUARANTINE)
        )
        reason = concat_ws(": ", "verdict", "faulty_columns")
        first_errors_df = errors_df.groupBy("file_id").agg(
            F.min("seq").alias("bad_seq"), min_by(reason, "seq").alias("bad_reason")
        )
        content = concat_ws(":", *CONTENT_KEY).alias("content")
        files_df = attempted_df.select("file_id", content, "first_seq")
        return cls(files_df.join(first_errors_df, "file_id", "left"), on_error)

    def certain_stops(self) -> DataFrame:
        """Return each file's ``stop_seq`` as known before restaurant identity resolution."""
        return self.files.select(
            "file_id", "content", self._stop(col("bad_seq")).alias("stop_seq")
        )

    def decide(self, conflicts_df: DataFrame | None = None) -> DataFrame:
        """Return each file's ``outcome``, its ``stop_seq``, and its ``fault`` if it fails.

        Files with the same content are attempted in order until one completes; only those after it
        are marked as duplicates.
        """
        files_df = self.files.withColumn("error_seq", col("bad_seq"))
        if conflicts_df is not None:
            first_conflicts_df = conflicts_df.groupBy("file_id").agg(
                F.min("seq").alias("conflict_seq")
            )
            files_df = files_df.join(first_conflicts_df, "file_id", "left")
            files_df = files_df.withColumn(
                "error_seq", least("bad_seq", "conflict_seq")
            )
        is_valid = col("error_seq").isNull()
        first_valid_df = (
            files_df.filter(is_valid)
            .groupBy("content")
            .agg(F.min("file_id").alias("winner"))
        )
        is_duplicate = col("file_id") > col("winner")
        outcome = (
            when(is_duplicate, DUPLICATE).when(is_valid, COMPLETED).otherwise(FAILED)
        )
        stop_seq = when(is_duplicate, col("first_seq")).otherwise(
            self._stop(col("error_seq"))
        )
        error_line = when(
            outcome == FAILED, col("error_seq") - col("first_seq") + FIRST_DATA_LINE
        )
        is_validation_error = col("error_seq") == col("bad_seq")
        reason = when(is_validation_error, col("bad_reason")).otherwise(NAME_CONFLICT)
        return skew_safe_join(files_df, first_valid_df, "content", "left").select(
            "file_id",
            "content",
            outcome.alias("outcome"),
            stop_seq.alias("stop_seq"),
            error_line.alias("error_line"),
            when(outcome == FAILED, reason).alias("fault"),
        )

    def _stop(self, error_seq: Column) -> Column:
        if self.on_error is OnError.ROLLBACK:
            return when(error_seq.isNotNull(), col("first_seq"))
        return error_seq


def get_stopped_files(outcomes_df: DataFrame) -> DataFrame:
    """Return the files that have a ``stop_seq``, typically a small set."""
    return outcomes_df.select("file_id", "stop_seq").filter(present("stop_seq"))


def filter_lines_before_stop(lines_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Keep the lines before their file's ``stop_seq``, and all lines of files without one."""
    is_before_stop = col("stop_seq").isNull() | (col("seq") < col("stop_seq"))
    return (
        skew_safe_join(lines_df, stops_df, "file_id", "left")
        .filter(is_before_stop)
        .drop("stop_seq")
    )


def get_rejected_rows(staged_df: DataFrame, conflicts_df: DataFrame) -> DataFrame:
    """Return the staged rows that are invalid or have a name conflict, with their ``reason``."""
    invalid_df = staged_df.filter(staging.is_invalid()).withColumn(
        "reason", col("verdict")
    )
    conflicting_df = staged_df.join(conflicts_df, "seq", "left_semi")
    return invalid_df.unionByName(
        conflicting_df.withColumn("reason", lit(NAME_CONFLICT))
    )


def count_lines(
    lines_df: DataFrame, stops_df: DataFrame, conflicts_df: DataFrame
) -> DataFrame:
    """Count the processed, skipped and quarantined lines of each file that had any effect.

    A conflict counts only if it did not stop its file. Its otherwise loadable line is then counted
    as quarantined instead of processed.
    """
    verdict = col("verdict")
    verdicts_df = lines_df.select("file_id", "seq", verdict).unionByName(
        conflicts_df.withColumn("verdict", lit(NAME_CONFLICT))
    )
    conflict_count = count_if(verdict == NAME_CONFLICT)
    return (
        filter_lines_before_stop(verdicts_df, stops_df)
        .groupBy("file_id")
        .agg(
            (count_if(staging.is_loadable()) - conflict_count).alias("processed_rows"),
            count_if(verdict == staging.SKIPPED).alias("skipped_rows"),
            (count_if(staging.is_invalid()) + conflict_count).alias("quarantined_rows"),
        )
    )
