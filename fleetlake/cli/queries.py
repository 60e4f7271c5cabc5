"""CLI commands that run a query and print or save the result."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlake.cli import options
from fleetlake.days import day_range
from fleetlake.errors import SettingError
from fleetlake.operators import lake_health
from fleetlake.plans import daily, fleet, ingest, lake, models, readings, streams
from fleetlake.sources.summary import SummaryTable
from fleetlake.sources.views import register_tables

LAKE_REPORTS = {
    "inventory": lambda source: lake_health.partition_inventory(
        source.object_lines(source.days())
    ),
    "audit": lambda source: lake_health.audit_objects(
        source.objects(), source.prefix, own_names=True
    ),
    "schema": lambda source: lake_health.infer_schema(source.lines(source.days())),
}

_READERS = {str: str, int: int, date: options.day, datetime: options.instant}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in (ingest, daily, lake, readings, fleet, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parse_query_arguments(query: Callable, assignments: list[str]) -> dict:
    """Parse `name=value` strings into keyword arguments for `query`, converting each to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    converters = {
        name: _READERS[type(default)]
        for name, default in defaults.items()
        if type(default) in _READERS
    }
    kwargs = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in converters:
            raise SettingError(
                f"{query.__name__} has no parameter {name!r}; it has: {', '.join(converters) or 'none'}"
            )
        try:
            kwargs[name] = converters[name](raw_value)
        except ValueError as error:
            raise SettingError(f"{name}: {error}") from error
    return kwargs


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of exported tables."""
    query = discover_queries()[args.name]
    options.output_result(
        query(spark, args.tables, **_parse_query_arguments(query, args.set)), args
    )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the `summary` and `raw` views. Querying the lake requires a date range."""
    register_tables(
        lake=options.lake_from_args(spark, args) if args.lake else None,
        days=day_range(args.first, args.last) if args.lake else None,
        summary=SummaryTable(spark, args.summary) if args.summary else None,
    )
    options.output_result(spark.sql(args.statement), args)


def run_lookup(spark: SparkSession, args: Namespace) -> None:
    """Look up the daily history of the given devices in the summary table."""
    options.output_result(
        SummaryTable(spark, args.summary)
        .lookup(args.device)
        .orderBy("device_id", "dt"),
        args,
    )


def run_inspect(spark: SparkSession, args: Namespace) -> None:
    """List a lake's partitions, audit its objects, or infer its schema."""
    options.output_result(
        LAKE_REPORTS[args.report](options.lake_from_args(spark, args)), args
    )


def run_gateways(spark: SparkSession, args: Namespace) -> None:
    """Group devices that share a gateway, based on the requests that delivered their readings."""
    options.output_result(
        lake_health.find_gateway_groups(spark.read.parquet(args.origins), "batch_id"),
        args,
    )


def add_commands(subparsers) -> None:
    """Register the read-only subcommands."""
    query_help = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in discover_queries().items()
    )
    parser = options.add_command(
        subparsers,
        "query",
        run_query,
        epilog=f"queries:\n{query_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=discover_queries(), metavar="name")
    parser.add_argument(
        "--tables", required=True, help="folder that holds the tables as <name>.parquet"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="such as day=2024-01-16",
    )
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "sql", run_sql)
    parser.add_argument("statement")
    parser.add_argument("--summary", help="path of the summary table")
    options.add_lake_options(parser, required=False)
    options.add_day_range_options(parser, required=False)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "lookup", run_lookup)
    parser.add_argument("--summary", required=True, help="path of the summary table")
    parser.add_argument(
        "--device", action="append", required=True, help="a device id; may be repeated"
    )
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "inspect", run_inspect)
    parser.add_argument("report", choices=LAKE_REPORTS)
    options.add_lake_options(parser)
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "gateways", run_gateways)
    parser.add_argument(
        "--origins",
        required=True,
        help="path of the table of origins that ingest wrote",
    )
    options.add_output_options(parser)
