"""Build a load's audit trail: one job per attempted file and one ledger row per completed file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dishlake.operators.outcomes import COMPLETED, FAILED
from dishlake.schema import FILE_LEDGER, JOB_COUNTERS, JOBS

PENDING = "pending"


def _filter_attempted(files: DataFrame) -> DataFrame:
    return files.filter(col("outcome").isin(COMPLETED, FAILED))


def build_pending_jobs(files: DataFrame, started_at: Column) -> DataFrame:
    """Build a pending job for each attempted file, with all counters set to 0."""
    initial_values = {
        "job_status": lit(PENDING),
        **dict.fromkeys(JOB_COUNTERS, lit(0)),
        "error_message": lit(None),
        "started_at": started_at,
        "completed_at": lit(None),
    }
    return JOBS.conform(_filter_attempted(files).withColumns(initial_values))


def build_job_updates(files: DataFrame) -> DataFrame:
    """Build each attempted file's final job update: counters if completed, else the first error.

    A loaded line counts as inserted even if it updated a row; ``error_rows`` counts skipped lines.
    """
    source_columns = ("total_rows", "processed_rows", "processed_rows", "skipped_rows")
    counters = [
        when(col("outcome") == COMPLETED, col(source)).alias(counter)
        for counter, source in zip(JOB_COUNTERS, source_columns)
    ]
    status = col("outcome").alias("job_status")
    return _filter_attempted(files).select("job_id", status, *counters, "error_message")


def update_jobs(jobs: DataFrame, updates: DataFrame, now: Column) -> DataFrame:
    """Apply one update per ``job_id``. Omitted or null fields keep their current value.

    ``completed_at`` is set to ``now`` for jobs updated to completed or failed.
    """
    fields = [name for name in updates.columns if name != "job_id"]
    updated_columns = {
        name: coalesce(col("update")[name], col(name)) for name in fields
    }
    if "job_status" in fields:
        is_terminal = col("update.job_status").isin(COMPLETED, FAILED)
        updated_columns["completed_at"] = when(is_terminal, now).otherwise(
            col("completed_at")
        )
    update_structs = updates.select("job_id", struct(*fields).alias("update"))
    return JOBS.conform(
        jobs.join(update_structs, "job_id", "left").withColumns(updated_columns)
    )


def build_ledger_entries(files: DataFrame, processed_at: Column) -> DataFrame:
    completed = files.filter(col("outcome") == COMPLETED)
    return FILE_LEDGER.conform(completed.withColumn("processed_at", processed_at))
