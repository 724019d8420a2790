"""Unpack the archived exports and ingest them into a working copy of the warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dishlake.operators.outcomes import OnError
from dishlake.plans import analysis, ingest
from dishlake.plans.ingest import LoadOptions
from dishlake.queries.inputs import WorkingCopy, existing_row_id
from dishlake.reports.restaurants import with_activity_totals
from dishlake.reports.sales import revenue
from dishlake.schema import (
    FILE_LEDGER,
    JOB_COUNTERS,
    JOBS,
    ORDERS,
    RATINGS,
    RESTAURANTS,
)
from dishlake.sources.warehouse import Warehouse

# Archive paths are only labels, so the path length limit is disabled by default.
_NO_PATH_LIMIT_OPTIONS = LoadOptions(max_path_length=None)


def ingest_archived_exports(
    spark: SparkSession, data_dir: str, options: LoadOptions = _NO_PATH_LIMIT_OPTIONS
) -> tuple[WorkingCopy, DataFrame]:
    """Ingest all archived exports into a new working copy, and return it with per-file outcomes."""
    working_copy = WorkingCopy.of(spark, data_dir)
    with working_copy.exports() as listing:
        return working_copy, ingest.ingest_listing(
            working_copy.warehouse, listing, options
        )


def ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export up to its first invalid line, and return each file's outcome."""
    _, files = ingest_archived_exports(spark, data_dir)
    return files.select(
        "file_id",
        "integration_name",
        "outcome",
        "processed_rows",
        "skipped_rows",
        "error_line",
    )


def ingest_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return why each rejected export failed: its path, integration name, headers or a value."""
    _, files = ingest_archived_exports(spark, data_dir, LoadOptions())
    rejected = files.filter(col("reason").isNotNull())
    return rejected.select(
        "file_id", "reason", "error_line", "target", "header", "seen_text"
    )


def ingest_atomic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, rolling back any file with an invalid line, and return all orders."""
    working_copy, _ = ingest_archived_exports(
        spark, data_dir, replace(_NO_PATH_LIMIT_OPTIONS, on_error=OnError.ROLLBACK)
    )
    return working_copy.orders()


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid lines, and return the quarantined lines with their rejection reasons."""
    working_copy, _ = ingest_archived_exports(
        spark, data_dir, replace(_NO_PATH_LIMIT_OPTIONS, on_error=OnError.QUARANTINE)
    )
    lines = working_copy.warehouse.read(ingest.QUARANTINED_LINES)
    return lines.select("file_id", "line_no", "integration_name", "reason", "raw_line")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load before its ledger write, rerun it, and return per-restaurant totals."""
    working_copy = WorkingCopy.of(spark, data_dir)
    with working_copy.exports() as listing:
        with working_copy.warehouse.change() as txn:
            ingest.apply_exports(txn, listing, _NO_PATH_LIMIT_OPTIONS)
        reopened = Warehouse.open(spark, working_copy.warehouse.root)
        ingest.ingest_listing(reopened, listing, _NO_PATH_LIMIT_OPTIONS)
    return with_activity_totals(
        *map(reopened.read, (RESTAURANTS, ORDERS, RATINGS))
    ).select(
        "platform_id",
        "restaurant_name",
        "external_id",
        existing_row_id(working_copy.given(RESTAURANTS), RESTAURANTS),
        "order_count",
        revenue().alias("total_revenue"),
        col("review_count").alias("rating_count"),
    )


def job_and_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job record for each attempted file, with its ledger entry if it completed."""
    working_copy, files = ingest_archived_exports(spark, data_dir)
    ledger = working_copy.warehouse.read(FILE_LEDGER).select(
        "job_id",
        col("file_hash").alias("ledger_hash"),
        col("total_rows").cast("bigint").alias("ledger_rows"),
    )
    jobs = files.select("file_id", "job_id").join(
        working_copy.warehouse.read(JOBS), "job_id"
    )
    return jobs.join(ledger, "job_id", "left").select(
        "file_id",
        "job_id",
        "integration_id",
        "file_path",
        "job_status",
        *(col(name).cast("bigint") for name in JOB_COUNTERS),
        "error_message",
        "ledger_hash",
        "ledger_rows",
    )


def ingest_then_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline: ingest the exports, write all reports, and return their overview.

    The two row-level reports (order outliers and recent reviews) are written but excluded from the
    overview, because they use newly assigned ids as tie-breakers.
    """
    working_copy, _ = ingest_archived_exports(spark, data_dir)
    reports = analysis.run_analysis(
        working_copy.warehouse, working_copy.scratch.new_path("reports")
    )
    del reports["order_outliers"], reports["recent_reviews"]
    return analysis.build_overview(reports)
