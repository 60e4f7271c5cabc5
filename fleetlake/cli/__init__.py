"""Command-line interface. Run `python -m fleetlake --help` to list the commands."""

import argparse
import logging
from collections.abc import Sequence

from fleetlake.cli import batch, models, queries, streams
from fleetlake.errors import FleetlakeError
from fleetlake.session import build_session

log = logging.getLogger("fleetlake")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets `run` to a handler that takes the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="fleetlake", description="Ingest, summarise and analyse device telemetry."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (batch, streams, models, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"fleetlake {args.command}"), args)
    except FleetlakeError as error:
        log.error("%s", error)
        return 1
    return 0
