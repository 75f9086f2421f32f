"""Subcommand registration and shared option definitions."""

from argparse import ArgumentTypeError, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from flowsentry.ml.forest import ForestSettings
from flowsentry.plans.catalog import QUERIES
from flowsentry.sources.topics import RATE_CAP
from flowsentry.storage.results import TABLE_NAMES
from flowsentry.streaming.job import BATCH_SECONDS

CommandHandler = Callable[[SparkSession, Namespace], None]


def _required_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _int_option(default: int, help_text: str) -> dict:
    return {
        "type": int,
        "default": default,
        "help": f"{help_text} (default: {default})",
    }


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def key_value_option(help_text: str) -> dict:
    """Return the ``add_argument`` keyword arguments for a repeatable NAME=VALUE option."""
    return {
        "action": "append",
        "default": [],
        "type": _pair,
        "help": f"{help_text} as NAME=VALUE",
    }


_OPTIONS = {
    "--data": _required_option(
        "folder of Parquet input tables, such as servers.parquet"
    ),
    "--captures": _required_option("folder of CSV capture files"),
    "--csv": _required_option("file or folder of labelled training CSV"),
    "--topic": _required_option("message topic: a folder, or kafka://host:port/name"),
    "--forward-to": _required_option("topic that gets the messages"),
    "--source": _required_option("folder that Parquet files of new rows arrive in"),
    "--model": _required_option("location of the saved models"),
    "--tables": _required_option("location of the result tables"),
    "--output": _required_option(
        "location for this job's results and, for a stream, its checkpoint"
    ),
    "--quarantine": _required_option("folder for the rejected lines"),
    "--delivery": _required_option(
        "name of this set of captures; a name is published only once"
    ),
    "--trees": _int_option(ForestSettings.trees, "trees in the forest"),
    "--max-depth": _int_option(ForestSettings.max_depth, "depth of the trees"),
    "--batch-seconds": _int_option(BATCH_SECONDS, "seconds between batches"),
    "--max-classes": _int_option(
        ForestSettings.max_classes, "most distinct labels to accept"
    ),
    "--rate-cap": {
        "type": int,
        "help": f"messages a second per partition (default: {RATE_CAP})",
    },
    "--topic-partitions": {
        "type": int,
        "help": "partitions of a Kafka topic, for its rate cap",
    },
    "--batch-bytes": _int_option(
        2**34, "most bytes of files that a batch takes from a folder"
    ),
    "--show": _int_option(20, "rows to print"),
    "--once": _flag_option("work off what has arrived, then end"),
    "--multiline": _flag_option("allow line breaks in quoted CSV cells"),
    "--complete-only": _flag_option(
        "publish only windows in which every server was attacked"
    ),
    "--running-totals": _flag_option(
        "show accuracy over all flows streamed, not the stored ones"
    ),
    "--limit": {
        "type": int,
        "help": "take this many data lines; the next call goes on from there",
    },
    "--before": {
        "type": date.fromisoformat,
        "help": "leave predictions from this day on pending",
    },
    "--mode": {
        "choices": ("error", "append"),
        "default": "error",
        "help": "what to do if the target exists (default: error)",
    },
    "--day": {
        "type": date.fromisoformat,
        "help": "score and replace only this day, YYYY-MM-DD",
    },
    "--write": {
        "help": "write all rows to this new Parquet folder instead of printing some"
    },
    "--format": {
        "default": "parquet",
        "help": "any Spark data source (default: parquet)",
    },
    "--option": key_value_option("option of that data source, such as its path,"),
    "table": {"choices": TABLE_NAMES, "help": "result table"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the queries listed below",
    },
}


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: CommandHandler
    options: tuple[str, ...]
    epilog: str | None

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"),
            help=self.run.__doc__,
            description=self.run.__doc__,
            epilog=self.epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for option in self.options:
            parser.add_argument(option, **_OPTIONS[option])
        parser.set_defaults(run=self.run)


class CommandRegistry(list[Command]):
    def add(
        self, *options: str, epilog: str | None = None
    ) -> Callable[[CommandHandler], CommandHandler]:
        """Return a decorator that registers a function as a subcommand with the given options."""

        def register(handler: CommandHandler) -> CommandHandler:
            self.append(Command(handler, options, epilog))
            return handler

        return register
