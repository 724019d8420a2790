"""Ingest CSV exports of any registered layout exactly once, equivalent to a sequential load.

A load commits two transactions. ``apply_exports`` commits restaurants, orders, ratings and the
pending jobs together with a checkpoint of each file's outcome. ``finalize_load`` then finalizes
the jobs and appends to the file ledger. A load interrupted before the first commit changes nothing;
one interrupted between the two resumes from the checkpoint, so no line is applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from dishlake.concurrency import run_concurrently
from dishlake.frames import skew_safe_join
from dishlake.functions.times import utc_now
from dishlake.integrations.model import (
    Integration,
    collect_active_integrations,
    find_integration,
)
from dishlake.operators import audit, outcomes, refusals, staging
from dishlake.operators.binding import assign_integrations
from dishlake.operators.identity.replay import SLICE_ROWS
from dishlake.operators.identity.resolver import RestaurantResolver, extract_mentions
from dishlake.operators.mapping import ColumnMapper
from dishlake.operators.numbering import with_running_totals
from dishlake.operators.outcomes import LoadAttempts, OnError
from dishlake.plans.store import build_table_writers
from dishlake.schema import (
    CONTENT_KEY,
    FILE_LEDGER,
    INTEGRATIONS,
    JOBS,
    MAX_LENGTH,
    RESTAURANTS,
    define_table,
)
from dishlake.session import limit_broadcast_size
from dishlake.sources.exports import (
    BLOCK_BYTES,
    FIRST_DATA_LINE,
    LISTING,
    inspect_exports,
    list_exports,
    read_lines,
)
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.tables import highest_id
from dishlake.sources.warehouse import Transaction, Warehouse

# Checkpoint of per-file outcomes for a load that has been applied but not yet finalized.
OPEN_LOAD = define_table(
    "open_load",
    **LISTING.types,
    file_hash="string",
    integration_id="bigint",
    integration_name="string",
    outcome="string",
    total_rows="bigint",
    processed_rows="bigint",
    skipped_rows="bigint",
    quarantined_rows="bigint",
    error_line="bigint",
    reason="string",
    target="string",
    header="string",
    seen_text="string",
    error_message="string",
    job_id="bigint",
    source_file_id="bigint",
)

QUARANTINED_LINES = define_table(
    "quarantined_lines",
    job_id="bigint",
    file_id="bigint",
    line_no="bigint",
    integration_name="string",
    reason="string",
    faulty_columns="string",
    raw_line="string",
)


@dataclass(frozen=True)
class LoadOptions:
    """Error policy and chunk sizes for a load. The sizes never affect the result.

    A file whose path is longer than ``max_path_length`` is rejected; None disables the limit.
    """

    on_error: OnError = OnError.STOP
    max_path_length: int | None = MAX_LENGTH["file_path"]
    block_bytes: int = BLOCK_BYTES
    slice_rows: int = SLICE_ROWS


def ingest_path(
    warehouse: Warehouse,
    path: str,
    integration: str | None = None,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Ingest one export, or a directory of exports in path order, and return one row per file.

    If ``integration`` is omitted, it is detected from each file's header. A missing path or an
    invalid integration name raises an error.
    """
    if integration:
        find_integration(
            collect_active_integrations(warehouse.read(INTEGRATIONS)), integration
        )
    with ScratchFolder(warehouse.spark, "listing") as scratch:
        return ingest_listing(
            warehouse, list_exports(path, scratch, integration), options
        )


def ingest_listing(
    warehouse: Warehouse, listing: DataFrame, options: LoadOptions = LoadOptions()
) -> DataFrame:
    """Ingest the listed files in ``file_id`` order, resuming any interrupted load."""
    with warehouse.change() as txn:
        apply_exports(txn, listing, options)
    return finalize_load(warehouse)


def apply_exports(
    txn: Transaction, listing: DataFrame, options: LoadOptions = LoadOptions()
) -> None:
    """Write the exports' data (phase one of a load), skipping files already in ``OPEN_LOAD``."""
    warehouse = txn.warehouse
    spark = txn.warehouse.spark
    started_at = utc_now()
    integrations = collect_active_integrations(warehouse.read(INTEGRATIONS))
    with limit_broadcast_size(spark), ScratchFolder(spark, "ingest") as scratch:
        prevalidated = _prevalidate_listing(warehouse, listing, integrations, options)
        used_ids = collect_set(when(col("outcome").isNull(), col("integration_id")))
        (files, metrics), resolver, max_job_id, max_ledger_id = run_concurrently(
            spark,
            lambda: scratch.keep_measured(
                prevalidated, "files", count=count("*"), in_use=used_ids
            ),
            lambda: RestaurantResolver(
                warehouse.read(RESTAURANTS), scratch, options.slice_rows
            ),
            lambda: txn.highest_id(JOBS),
            lambda: highest_id(_ledger_with_open_load(warehouse), FILE_LEDGER),
        )
        if not metrics["count"]:
            return
        candidates = scratch.keep(
            _assign_ids_and_seq(files, metrics["count"], max_job_id, max_ledger_id),
            "attempted",
        )
        lines = scratch.keep(_stage_files(candidates, integrations, options), "lines")
        attempts = LoadAttempts.of(candidates, lines, options.on_error)
        resolution = resolver.resolve_files(
            extract_mentions(lines, "file_id"), attempts
        )
        attempted = candidates.join(resolution.decided, "file_id")

        def write_outcomes() -> None:
            counts = outcomes.count_lines(lines, resolution.stops, resolution.conflicts)
            failed = attempted.filter(col("outcome") == outcomes.FAILED)
            invalid_cells = refusals.find_invalid_cells(failed, integrations)
            enriched = attempted.join(counts, "file_id", "left").join(
                invalid_cells, "file_id", "left"
            )
            txn.append(
                OPEN_LOAD,
                _build_file_results(_get_unattempted_files(files, attempted), enriched),
            )
            new_job_files = txn.read(OPEN_LOAD).filter(col("job_id") > max_job_id)
            txn.append(JOBS, audit.build_pending_jobs(new_job_files, started_at))

        def write_quarantine() -> None:
            completed = attempted.filter(col("outcome") == outcomes.COMPLETED)
            rejected = outcomes.get_rejected_rows(lines, resolution.conflicts)
            txn.append(
                QUARANTINED_LINES, skew_safe_join(rejected, completed, "file_id")
            )

        used_integrations = [
            i for i in integrations if i.integration_id in metrics["in_use"]
        ]
        writers = [
            *build_table_writers(txn, lines, resolution, used_integrations, scratch),
            write_outcomes,
        ]
        if options.on_error is OnError.QUARANTINE:
            writers.append(write_quarantine)
        run_concurrently(spark, *writers)


def finalize_load(warehouse: Warehouse) -> DataFrame:
    """Update the jobs and file ledger (phase two of a load), and return one row per file."""
    files = warehouse.read(OPEN_LOAD)
    if warehouse.has(OPEN_LOAD):
        now = utc_now()
        job_updates = audit.build_job_updates(files)
        with limit_broadcast_size(warehouse.spark), warehouse.change() as txn:
            txn.merge(
                JOBS,
                job_updates.select("job_id"),
                lambda jobs: audit.update_jobs(jobs, job_updates, now),
            )
            txn.append(FILE_LEDGER, audit.build_ledger_entries(files, now))
            txn.drop(OPEN_LOAD)
    return files


def _ledger_with_open_load(warehouse: Warehouse) -> DataFrame:
    pending_entries = audit.build_ledger_entries(warehouse.read(OPEN_LOAD), lit(None))
    return warehouse.read(FILE_LEDGER).unionByName(pending_entries)


def _prevalidate_listing(
    warehouse: Warehouse,
    listing: DataFrame,
    integrations: Sequence[Integration],
    options: LoadOptions,
) -> DataFrame:
    files = assign_integrations(
        inspect_exports(listing, options.block_bytes), integrations
    )
    if warehouse.has(OPEN_LOAD):
        # A struct join key is null-safe, which matters for files with no matching integration.
        file_key = struct("location", *CONTENT_KEY).alias("file")
        processed_keys = warehouse.read(OPEN_LOAD).select(file_key)
        files = (
            files.select("*", file_key)
            .join(processed_keys, "file", "left_anti")
            .drop("file")
        )
    return outcomes.prevalidate_files(
        files, _ledger_with_open_load(warehouse), options.max_path_length
    )


def _assign_ids_and_seq(
    files: DataFrame, file_count: int, max_job_id: int, max_ledger_id: int
) -> DataFrame:
    """Return the files to attempt, with their audit ids and the ``seq`` of their first data line."""
    numbered = with_running_totals(
        files.filter(col("outcome").isNull()).drop("outcome"),
        "file_id",
        max_rows=file_count,
        attempt=lit(1),
        last_seq=col("total_rows"),
    )
    return numbered.withColumns(
        {
            "first_seq": col("last_seq") - col("total_rows") + 1,
            "job_id": col("attempt") + max_job_id,
            "source_file_id": col("attempt") + max_ledger_id,
        }
    )


def _stage_files(
    files: DataFrame, integrations: Sequence[Integration], options: LoadOptions
) -> DataFrame:
    mapper = ColumnMapper.of(*integrations)
    mapped = mapper.map_files(files, read_lines, "first_seq")
    sequenced = mapped.withColumn(
        "seq", col("first_seq") + col("line_no") - FIRST_DATA_LINE
    )
    quarantine_columns = ["raw_line"] if options.on_error is OnError.QUARANTINE else []
    return staging.prepare_for_storage(
        staging.stage_rows(
            sequenced, mapper, "seq", "file_id", "line_no", *quarantine_columns
        )
    )


def _get_unattempted_files(files: DataFrame, attempted: DataFrame) -> DataFrame:
    """Return the files that were not read.

    A later copy of a completed file is marked as a duplicate regardless of its path.
    """
    completed = attempted.filter(col("outcome") == outcomes.COMPLETED)
    originals = completed.select(*CONTENT_KEY, col("file_id").alias("completed_as"))
    outcome = when(col("completed_as") < col("file_id"), outcomes.DUPLICATE)
    joined = skew_safe_join(
        files.filter(col("outcome").isNotNull()), originals, CONTENT_KEY, "left"
    )
    return joined.withColumn("outcome", outcome.otherwise(col("outcome")))


def _build_file_results(unattempted: DataFrame, attempted: DataFrame) -> DataFrame:
    """Return one result row per file, with null audit ids for files found to be duplicates."""
    outcome = col("outcome")
    audit_ids = {
        "job_id": when(outcome != outcomes.DUPLICATE, col("job_id")),
        "source_file_id": when(outcome == outcomes.COMPLETED, col("source_file_id")),
    }
    files = attempted.withColumns(audit_ids).unionByName(
        unattempted, allowMissingColumns=True
    )
    count_columns = ["processed_rows", "skipped_rows", "quarantined_rows"]
    return refusals.with_error_details(files.fillna(0, count_columns))
