"""CLI commands for batch jobs."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import asdict, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.cli import options
from fleetlake.days import day_range, resolve_day
from fleetlake.jobs import ingest, maintenance
from fleetlake.jobs.daily import DailyJob, DayReport, raise_if_failed
from fleetlake.jobs.environment import ENVIRONMENTS, Environment
from fleetlake.operators.run_reports import DEFAULT_ENV
from fleetlake.sources.inbox import read_input
from fleetlake.sources.lake import Lake, LakeUnion
from fleetlake.sources.raw import RawTable
from fleetlake.sources.summary import SummaryTable


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.input, schemas.REQUESTS, args.format)


def _build_lake_union(spark: SparkSession, args: Namespace) -> LakeUnion:
    return LakeUnion([Lake(spark, root, args.prefix) for root in args.lake])


def _get_source_and_target_lakes(
    spark: SparkSession, args: Namespace
) -> tuple[Lake, Lake]:
    source = options.lake_from_args(spark, args)
    target = Lake(spark, args.to, args.prefix)
    maintenance.require_separate_lakes(source, target)
    return source, target


def _build_daily_job(spark: SparkSession, args: Namespace) -> DailyJob:
    source = (
        _build_lake_union(spark, args)
        if args.lake
        else RawTable(read_input(spark, args.raw_table, schemas.RAW))
    )
    reports_path = args.reports or f"{args.summary.rstrip('/')}-reports"
    job = DailyJob(
        source, SummaryTable(spark, args.summary), reports_path, args.env, args.now
    )
    return replace(job, job_id=args.job_id) if args.job_id else job


def _print_and_check_reports(reports: list[DayReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report), default=str))
    raise_if_failed(reports)


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate requests, append their readings to the lake, and write a receipt for each request."""
    ingest.ingest(
        _read_requests(spark, args),
        options.lake_from_args(spark, args),
        options.receipts_path_from_args(args),
        args.origins,
    )


def run_daily(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the readings for one arrival date and upsert the result into the summary table."""
    _print_and_check_reports(
        _build_daily_job(spark, args).run_days([resolve_day(args.date, args.now)])
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Aggregate and upsert a date range. Rerun with the same job id to resume an interrupted backfill."""
    _print_and_check_reports(
        _build_daily_job(spark, args).backfill(args.first, args.last)
    )


def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Aggregate and upsert the days that have files newer than their summary rows."""
    _print_and_check_reports(
        _build_daily_job(spark, args).catch_up(
            _build_lake_union(spark, args).files(), timedelta(minutes=args.commit_delay)
        )
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Ingest requests into an environment's lake and update its summary table."""
    _print_and_check_reports(
        Environment(spark, args.root, args.env).load(
            _read_requests(spark, args), args.now
        )
    )


def run_quarantine_requests(spark: SparkSession, args: Namespace) -> None:
    """Quarantine rejected requests with their bodies and validation errors."""
    ingest.quarantine_rejected(_read_requests(spark, args), args.quarantine)


def run_salvage(spark: SparkSession, args: Namespace) -> None:
    """Write the valid readings from rejected requests to a separate lake."""
    ingest.salvage_valid_readings(
        _read_requests(spark, args), options.lake_from_args(spark, args), args.origins
    )


def run_import_records(spark: SparkSession, args: Namespace) -> None:
    """Load a gateway log into the lake, quarantining invalid records individually."""
    records_df = read_input(spark, args.input, schemas.CLIENT_RECORDS, args.format)
    ingest.import_records(
        records_df, options.lake_from_args(spark, args), args.date, args.quarantine
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Copy a date range to another lake, compacting each daily partition into a few large files."""
    source, target = _get_source_and_target_lakes(spark, args)
    line_counts = maintenance.compact(
        source.lines(day_range(args.first, args.last)), target
    )
    for day, line_count in sorted(line_counts.items()):
        print(json.dumps({"dt": str(day), "lines": line_count}))


def run_quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Copy the valid lines in a date range to another lake, and quarantine the invalid ones with their origin."""
    source, target = _get_source_and_target_lakes(spark, args)
    maintenance.quarantine_bad_lines(
        source.object_lines(day_range(args.first, args.last)), target, args.quarantine
    )


def _add_daily_options(parser: ArgumentParser, *, lakes_only: bool = False) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--lake",
        action="append",
        help="root of a lake; repeat it to read several as one",
    )
    if not lakes_only:
        source_group.add_argument(
            "--raw-table", help="path of typed raw readings in Parquet"
        )
    options.add_prefix_option(parser)
    parser.add_argument("--summary", required=True, help="path of the summary table")
    parser.add_argument(
        "--reports", help="path of the run reports (default: SUMMARY-reports)"
    )
    parser.add_argument(
        "--env", help=f"environment label of the run (default: {DEFAULT_ENV})"
    )
    parser.add_argument("--job-id", help="id of the run (default: a new one)")
    options.add_clock_option(parser)


def _add_ingest_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "ingest", run_ingest)
    options.add_input_options(parser, "requests")
    options.add_lake_options(parser)
    options.add_receipts_options(parser)

    parser = options.add_command(
        subparsers, "quarantine-requests", run_quarantine_requests
    )
    options.add_input_options(parser, "requests")
    parser.add_argument(
        "--quarantine", required=True, help="path of the table of rejected requests"
    )

    parser = options.add_command(subparsers, "salvage", run_salvage)
    options.add_input_options(parser, "requests")
    options.add_lake_options(parser)
    parser.add_argument(
        "--origins",
        required=True,
        help="path of the table that ties the readings to their requests",
    )

    parser = options.add_command(subparsers, "import-records", run_import_records)
    options.add_input_options(parser, "log records")
    options.add_lake_options(parser)
    parser.add_argument(
        "--date",
        type=options.day,
        required=True,
        help="arrival day to file the records under",
    )
    parser.add_argument(
        "--quarantine", required=True, help="path of the table of faulty records"
    )


def _add_daily_commands(subparsers) -> None:
    parser = options.add_command(subparsers, "daily", run_daily)
    _add_daily_options(parser)
    parser.add_argument(
        "--date",
        help="day to process, as YYYY-MM-DD (unset or empty: yesterday in UTC)",
    )

    parser = options.add_command(subparsers, "backfill", run_backfill)
    _add_daily_options(parser)
    options.add_day_range_options(parser)

    parser = options.add_command(subparsers, "catch-up", run_catch_up)
    _add_daily_options(parser, lakes_only=True)
    parser.add_argument(
        "--commit-delay",
        type=int,
        default=0,
        help="minutes for which a new file can stay invisible",
    )

    parser = options.add_command(subparsers, "load", run_load)
    options.add_input_options(parser, "requests")
    parser.add_argument(
        "--root", required=True, help="folder that holds the environments"
    )
    parser.add_argument(
        "--env", type=str.lower, default=DEFAULT_ENV, choices=ENVIRONMENTS
    )
    options.add_clock_option(parser)


def _add_copy_command(subparsers, name: str, run) -> ArgumentParser:
    parser = options.add_command(subparsers, name, run)
    options.add_lake_options(parser)
    options.add_day_range_options(parser)
    parser.add_argument(
        "--to", required=True, help="root of the lake that takes the copy"
    )
    return parser


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    _add_ingest_commands(subparsers)
    _add_daily_commands(subparsers)
    _add_copy_command(subparsers, "compact", run_compact)
    parser = _add_copy_command(subparsers, "quarantine-lines", run_quarantine_lines)
    parser.add_argument(
        "--quarantine", required=True, help="path of the table of bad lines"
    )
