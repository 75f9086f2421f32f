"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from flowsentry.cli import batch, streams
from flowsentry.cli.options import key_value_option
from flowsentry.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "flowsentry", description="Network-attack monitoring."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument("--conf", **key_value_option("Spark setting"))
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    try:
        args.run(build_session(args.master, dict(args.conf)), args)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"flowsentry: {error}") from error
