"""CLI entry point. Run ``python -m dishlake --warehouse FOLDER COMMAND`` or use spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dishlake.errors import ConfigurationError, DishlakeError
from dishlake.integrations.builtin import IntegrationDefinition
from dishlake.operators.integrity import find_violations
from dishlake.operators.outcomes import OnError
from dishlake.plans import adhoc, analysis, ingest, setup, upkeep
from dishlake.plans.feeds import load_feed
from dishlake.reports import operations
from dishlake.schema import INTEGRATIONS, JOBS, PLATFORMS, WAREHOUSE_TABLES
from dishlake.session import build_session
from dishlake.sources.feeds import FEEDS
from dishlake.sources.filesystem import escape_glob
from dishlake.sources.scratch import ScratchFolder
from dishlake.sources.warehouse import Warehouse
from dishlake.streaming.exports import list_in_arrival_order, watch_exports

SUCCESS, BAD_DATA, BAD_REQUEST = 0, 1, 2

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for bad data, 2 for a bad request."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("dishlake").setLevel(logging.INFO)
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or SUCCESS
        )
    except (DishlakeError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return BAD_REQUEST


def _init_warehouse(spark: SparkSession, options: argparse.Namespace) -> None:
    """create the warehouse and register the built-in platforms and integrations"""
    setup.set_up(spark, options.warehouse, options.start_from)
    _list_integrations(spark, options)


def _register_integrations(spark: SparkSession, options: argparse.Namespace) -> None:
    """add or replace the integrations that a JSON file lists"""
    try:
        definitions = [
            IntegrationDefinition(**entry)
            for entry in json.loads(Path(options.file).read_bytes())
        ]
    except (OSError, ValueError, TypeError) as error:
        raise ConfigurationError(
            f"cannot read definitions from {options.file}: {error}"
        ) from error
    setup.register_definitions(Warehouse.open(spark, options.warehouse), definitions)
    _list_integrations(spark, options)


def _ingest_exports(spark: SparkSession, options: argparse.Namespace) -> int:
    """load a CSV export or a folder of them"""
    warehouse = Warehouse.open(spark, options.warehouse)
    files_df = ingest.ingest_path(
        warehouse, options.path, options.integration, _load_options(options)
    )
    counts = (
        F.sum(n).alias(n)
        for n in ("processed_rows", "skipped_rows", "quarantined_rows")
    )
    _show_rows(
        files_df.groupBy("outcome").agg(count("*").alias("files"), *counts), options
    )
    rejected_df = files_df.filter(col("reason").isNotNull())
    return _report_violations(
        rejected_df.select("file_path", "outcome", "error_message"), options
    )


def _watch_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """load the exports that arrive in a folder, each once"""
    watch_exports(
        Warehouse.open(spark, options.warehouse),
        options.path,
        partial(list_in_arrival_order, integration=options.integration),
        _load_options(options),
        options.interval,
    ).awaitTermination()


def _load_feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """load a raw feed from Parquet, setting bad rows aside"""
    feed = _FEEDS_BY_NAME[options.name]
    raw_df = spark.read.schema(feed.table.ddl).parquet(options.path)
    counts = load_feed(Warehouse.open(spark, options.warehouse), feed, raw_df)
    print(
        f"processed {counts.processed}, skipped {counts.skipped}, quarantined {counts.quarantined}"
    )


def _print_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """print the order and review reports"""
    with ScratchFolder(spark, "reports") as scratch:
        output_dir = options.output or scratch.new_path("reports")
        reports = analysis.run_analysis(
            Warehouse.open(spark, options.warehouse), output_dir
        )
        for name, report_df in reports.items():
            print(name.replace("_", " ").capitalize())
            _show_rows(report_df, options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """run a SQL statement on the warehouse tables"""
    warehouse = Warehouse.open(spark, options.warehouse)
    result_df = adhoc.query_warehouse(warehouse, options.statement, dict(options.set))
    _show_rows(_save_if_requested(result_df, options), options)


def _list_integrations(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the active integrations"""
    tables = map(
        Warehouse.open(spark, options.warehouse).read, (INTEGRATIONS, PLATFORMS)
    )
    _show_rows(operations.integration_list(*tables), options)


def _list_jobs(spark: SparkSession, options: argparse.Namespace) -> None:
    """list the newest ingestion jobs"""
    jobs_df = Warehouse.open(spark, options.warehouse).read(JOBS)
    _show_rows(operations.recent_jobs(jobs_df, options.limit), options)


def _check_constraints(spark: SparkSession, options: argparse.Namespace) -> int:
    """find rows that break a foreign or unique key"""
    warehouse = Warehouse.open(spark, options.warehouse)
    return _report_violations(
        find_violations({t: warehouse.read(t) for t in WAREHOUSE_TABLES}), options
    )


def _merge_restaurants(spark: SparkSession, options: argparse.Namespace) -> None:
    """merge restaurants whose names differ only in case or spacing"""
    upkeep.merge_restaurants(Warehouse.open(spark, options.warehouse))


def _compact_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """rewrite orders and ratings by platform and time, in few files"""
    upkeep.compact_facts(Warehouse.open(spark, options.warehouse))


def _list_obsolete_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """print the table files and folders that the newest version no longer uses"""
    for path in Warehouse.open(spark, options.warehouse).superseded_files():
        print(path)


def _load_options(options: argparse.Namespace) -> ingest.LoadOptions:
    return ingest.LoadOptions(OnError(options.on_error))


def _show_rows(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _save_if_requested(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Write the full result to ``--output`` if set, since only the first rows are printed."""
    if not options.output:
        return df
    df.write.parquet(options.output)
    return df.sparkSession.read.parquet(escape_glob(options.output))


def _report_violations(violations_df: DataFrame, options: argparse.Namespace) -> int:
    violations_df = _save_if_requested(violations_df, options)
    if violations_df.isEmpty():
        return SUCCESS
    _show_rows(violations_df, options)
    return BAD_DATA


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dishlake", description="Load and analyse delivery orders."
    )
    parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
    parser.add_argument(
        "--rows", type=int, default=100, help="the most rows to print per table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("setup", _init_warehouse).add_argument(
        "--start-from", help="a folder of existing tables"
    )
    add_command("register", _register_integrations).add_argument("file")

    process_parser = add_command("process", _ingest_exports)
    watch_parser = add_command("watch", _watch_folder)
    for ingest_parser in (process_parser, watch_parser):
        ingest_parser.add_argument("path")
        ingest_parser.add_argument(
            "integration", nargs="?", help="recognised by header if left out"
        )
        policies = [policy.value for policy in OnError]
        ingest_parser.add_argument(
            "--on-error", choices=policies, default=OnError.STOP.value
        )
    watch_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )

    feed_parser = add_command("feed", _load_feed)
    feed_parser.add_argument("name", choices=_FEEDS_BY_NAME)
    feed_parser.add_argument("path")

    add_command("analyse", _print_reports).add_argument(
        "--output", help="a new folder to keep the tables in"
    )
    sql_parser = add_command("sql", _run_query)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add_command("integrations", _list_integrations)
    add_command("jobs", _list_jobs).add_argument("--limit", type=int, default=20)
    for command_parser in (
        process_parser,
        sql_parser,
        add_command("check", _check_constraints),
    ):
        command_parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    add_command("merge-restaurants", _merge_restaurants)
    add_command("compact", _compact_tables)
    add_command("superseded", _list_obsolete_files)
    return parser
