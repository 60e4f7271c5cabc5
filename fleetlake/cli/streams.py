"""CLI commands for streaming jobs."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from fleetlake import schemas
from fleetlake.cli import options
from fleetlake.operators.fleet import compute_historical_ranges
from fleetlake.sources.inbox import read_inbox
from fleetlake.sources.summary import SummaryTable
from fleetlake.streaming.aggregates import (
    IngestHealth,
    LatestReadings,
    LiveSummary,
    SlidingFleetStats,
)
from fleetlake.streaming.alerts import RangeAlerts, WarningEscalations
from fleetlake.streaming.ingest import ColumnarCopy, DeduplicatedReadings, IngestStream
from fleetlake.streaming.presence import DeviceSessions, SilenceAlerts
from fleetlake.streaming.runner import Runner, StreamJob, await_all

# Monitor name -> (job class, input schema), for jobs that only need an output path.
MONITORS = {
    "distinct-readings": (DeduplicatedReadings, schemas.REQUESTS),
    "ingest-health": (IngestHealth, schemas.REQUESTS),
    "silence-alerts": (SilenceAlerts, schemas.REQUESTS),
    "latest-readings": (LatestReadings, schemas.RAW),
    "sessions": (DeviceSessions, schemas.RAW),
    "fleet-stats": (SlidingFleetStats, schemas.RAW),
    "escalations": (WarningEscalations, schemas.CLIENT_RECORDS),
}


def _build_runner(args: Namespace) -> Runner:
    return Runner(args.checkpoint, args.interval, args.partitions)


def _run_stream_job(
    job: StreamJob, schema: str, spark: SparkSession, args: Namespace
) -> None:
    stream_df = read_inbox(spark, args.inbox, schema, args.format, args.max_files)
    await_all(job.start(stream_df, _build_runner(args)))


def run_ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest requests into a lake as they arrive."""
    job = IngestStream(
        options.lake_from_args(spark, args),
        options.receipts_path_from_args(args),
        args.origins,
    )
    _run_stream_job(job, schemas.REQUESTS, spark, args)


def run_summary_stream(spark: SparkSession, args: Namespace) -> None:
    """Update the summary table from a stream of typed readings."""
    _run_stream_job(
        LiveSummary(SummaryTable(spark, args.summary), args.quarantine),
        schemas.RAW,
        spark,
        args,
    )


def run_range_alerts(spark: SparkSession, args: Namespace) -> None:
    """Alert on incoming readings outside their device's historical range in the summary table."""
    ranges_df = compute_historical_ranges(
        SummaryTable(spark, args.summary).read(), args.before
    )
    _run_stream_job(
        RangeAlerts(spark, args.output, ranges_df), schemas.RAW, spark, args
    )


def run_monitor(spark: SparkSession, args: Namespace) -> None:
    """Run the named monitoring job, updating its output table as input arrives."""
    job_class, schema = MONITORS[args.name]
    _run_stream_job(job_class(spark, args.output), schema, spark, args)


def run_columnar_copy(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a lake and append their readings to a Parquet table."""
    job = ColumnarCopy(spark, args.output, args.prefix)
    await_all(
        job.follow(
            options.lake_from_args(spark, args), _build_runner(args), args.max_files
        )
    )


def _add_stream_command(
    subparsers, name: str, run, inbox: str | None
) -> ArgumentParser:
    parser = options.add_command(subparsers, name, run)
    if inbox:
        options.add_input_options(parser, f"arriving {inbox}", "--inbox")
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="folder on shared storage; reuse it to resume",
    )
    parser.add_argument(
        "--interval",
        help="such as '1 minute' (default: take in what has arrived, then stop)",
    )
    parser.add_argument(
        "--max-files", type=int, help="the most input files per micro-batch"
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="shuffle and state partitions (default: the session's)",
    )
    return parser


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = _add_stream_command(
        subparsers, "ingest-stream", run_ingest_stream, "requests"
    )
    options.add_lake_options(parser)
    options.add_receipts_options(parser)

    parser = _add_stream_command(
        subparsers, "summary-stream", run_summary_stream, "readings"
    )
    parser.add_argument("--summary", required=True, help="path of the summary table")
    parser.add_argument(
        "--quarantine",
        required=True,
        help="path of the table of readings without a device",
    )

    parser = _add_stream_command(
        subparsers, "range-alerts", run_range_alerts, "readings"
    )
    parser.add_argument("--summary", required=True, help="path of the summary table")
    parser.add_argument(
        "--before",
        type=options.day,
        required=True,
        help="take the ranges from the days before this",
    )
    parser.add_argument("--output", required=True, help="path of the table of alerts")

    parser = _add_stream_command(subparsers, "monitor", run_monitor, "input files")
    parser.add_argument("name", choices=MONITORS)
    parser.add_argument("--output", required=True, help="path of the live table")

    parser = _add_stream_command(subparsers, "columnar-copy", run_columnar_copy, None)
    options.add_lake_options(parser)
    parser.add_argument(
        "--output", required=True, help="folder for the copy and its quarantine"
    )
