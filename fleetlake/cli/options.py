"""Shared command-line options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.days import parse_day
from fleetlake.operators.lines import DEFAULT_PREFIX
from fleetlake.sources.lake import Lake


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None], **kwargs
) -> ArgumentParser:
    """Register a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__, **kwargs
    )
    parser.set_defaults(run=handler)
    return parser


def day(text: str) -> date:
    """Parse a `YYYY-MM-DD` argument."""
    return parse_day(text)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp argument, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def add_input_options(
    parser: ArgumentParser, description: str, flag: str = "--input"
) -> None:
    """Add the input path and file format options."""
    parser.add_argument(flag, required=True, help=f"path of the {description}")
    parser.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "json"),
        help="their file format",
    )


def add_lake_options(parser: ArgumentParser, *, required: bool = True) -> None:
    """Add the root path and prefix options for a single lake."""
    parser.add_argument("--lake", required=required, help="root of the lake")
    add_prefix_option(parser)


def add_prefix_option(parser: ArgumentParser) -> None:
    """Add the option for the directory under the lake root that holds the date partitions."""
    parser.add_argument(
        "--prefix",
        default=DEFAULT_PREFIX,
        help="folder below a lake's root (default: %(default)s)",
    )


def add_receipts_options(parser: ArgumentParser) -> None:
    """Add the output path options for the receipts and origins tables."""
    parser.add_argument(
        "--origins",
        help="path of a table that ties each reading to its request (default: none)",
    )
    parser.add_argument(
        "--receipts", help="path of the receipts table (default: LAKE/receipts/PREFIX)"
    )


def add_clock_option(parser: ArgumentParser) -> None:
    """Add the option that overrides the current time for a run."""
    parser.add_argument(
        "--now",
        type=instant,
        default=datetime.now(UTC),
        help="the run's clock (default: the time)",
    )


def add_day_range_options(parser: ArgumentParser, *, required: bool = True) -> None:
    """Add the options for an inclusive date range."""
    parser.add_argument(
        "--first", type=day, required=required, help="first day, as YYYY-MM-DD"
    )
    parser.add_argument(
        "--last", type=day, required=required, help="last day, as YYYY-MM-DD"
    )


def add_output_options(parser: ArgumentParser) -> None:
    """Add the output path option."""
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print its first rows)",
    )


def lake_from_args(spark: SparkSession, args: Namespace) -> Lake:
    """Build a `Lake` from the options added by `add_lake_options`."""
    return Lake(spark, args.lake, args.prefix)


def receipts_path_from_args(args: Namespace) -> str:
    """Return the `--receipts` path, or its default location under the lake root."""
    return args.receipts or f"{args.lake}/receipts/{args.prefix}"


def output_result(result_df: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if `--output` is set; otherwise print its first rows."""
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=False)
