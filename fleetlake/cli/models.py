"""CLI commands for building and using the status model and the device cardinality sketches."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from fleetlake import schemas
from fleetlake.cli import options
from fleetlake.days import day_range
from fleetlake.functions.values import is_finite
from fleetlake.models.status import StatusModel, get_labelled_records
from fleetlake.sources.inbox import read_input
from fleetlake.sources.sketches import SketchTable


def _load_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    return options.lake_from_args(spark, args).read(day_range(args.first, args.last))


def run_train_status(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model that predicts the device-reported status of a reading, using a gateway log."""
    StatusModel(spark, args.model).train(
        get_labelled_records(
            read_input(spark, args.input, schemas.CLIENT_RECORDS, args.format)
        )
    )


def run_score_status(spark: SparkSession, args: Namespace) -> None:
    """Predict the status of the lake's readings with a saved model."""
    options.output_result(
        StatusModel(spark, args.model).score(
            _load_readings(spark, args).filter(is_finite("value"))
        ),
        args,
    )


def run_sketch(spark: SparkSession, args: Namespace) -> None:
    """Store a cardinality sketch of the active devices for each day in a date range."""
    SketchTable(spark, args.sketches).update(_load_readings(spark, args))


def run_count_devices(spark: SparkSession, args: Namespace) -> None:
    """Estimate the number of distinct active devices in a date range from the stored sketches."""
    print(SketchTable(spark, args.sketches).devices_between(args.first, args.last))


def add_commands(subparsers) -> None:
    """Register the status model and sketch subcommands."""
    parser = options.add_command(subparsers, "train-status", run_train_status)
    options.add_input_options(parser, "log records")
    parser.add_argument("--model", required=True, help="new folder for the model")

    parser = options.add_command(subparsers, "score-status", run_score_status)
    options.add_lake_options(parser)
    options.add_day_range_options(parser)
    parser.add_argument("--model", required=True, help="folder of the model")
    options.add_output_options(parser)

    parser = options.add_command(subparsers, "sketch", run_sketch)
    options.add_lake_options(parser)
    options.add_day_range_options(parser)
    parser.add_argument(
        "--sketches", required=True, help="path of the table of sketches"
    )

    parser = options.add_command(subparsers, "count-devices", run_count_devices)
    options.add_day_range_options(parser)
    parser.add_argument(
        "--sketches", required=True, help="path of the table of sketches"
    )
