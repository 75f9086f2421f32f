"""Subcommands for batch jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flowsentry.cli.options import CommandRegistry
from flowsentry.jobs import dashboard as panels
from flowsentry.jobs import loading, publishing, training
from flowsentry.jobs.ingest import ResumableIngest, publish_captures
from flowsentry.jobs.system import run_system
from flowsentry.ml.forest import ForestSettings
from flowsentry.ml.store import ModelStore
from flowsentry.plans.catalog import QUERIES
from flowsentry.sources.capture_files import list_captures, read_capture_files
from flowsentry.sources.tables import read_classes, read_servers, read_table
from flowsentry.sources.topics import open_topic
from flowsentry.sources.training_csv import read_raw_training_csv
from flowsentry.storage.results import ResultTables

COMMANDS = CommandRegistry()

_TRAINING_OPTIONS = "--multiline", "--max-classes"
_QUERY_HELP = "\n".join(
    f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
)


def _load_training_cells(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_raw_training_csv(spark, args.csv, args.multiline)


@COMMANDS.add(
    "--captures", "--csv", "--data", "--output", "--delivery", *_TRAINING_OPTIONS
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Create the tables, train, publish, score and report. Rerun to resume an interrupted run."""
    lines = read_capture_files(spark, args.captures)
    servers = read_servers(spark, args.data)
    training_df = _load_training_cells(spark, args)
    settings = ForestSettings(max_classes=args.max_classes)
    report = run_system(
        lines, training_df, servers, args.output, args.delivery, settings
    )
    report.show(truncate=False)


@COMMANDS.add("--data", "--tables")
def setup_tables(spark: SparkSession, args: Namespace) -> None:
    """Create the result tables and load the existing predictions and rate snapshots."""
    table_names = "prediction_log", "attack_snapshots", "traffic_snapshots"
    inputs = (read_table(spark, args.data, name) for name in table_names)
    loading.set_up_tables(ResultTables(spark, args.tables), *inputs).show(
        truncate=False
    )


@COMMANDS.add("--csv", "--model", "--trees", "--max-depth", *_TRAINING_OPTIONS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the attack classifier, evaluate it on a holdout set and promote it to serving."""
    settings = ForestSettings(args.trees, args.max_depth, max_classes=args.max_classes)
    report = training.train_from_csv(
        spark, args.csv, args.model, settings, args.multiline
    )
    report.show(truncate=False, vertical=True)


@COMMANDS.add("--csv", "--model", *_TRAINING_OPTIONS)
def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate tree count and depth, and promote the best model to serving."""
    training_df = _load_training_cells(spark, args)
    model_store = ModelStore(spark, args.model)
    training.tune_and_save(training_df, model_store, args.max_classes).show()


@COMMANDS.add("--csv", "--topic", "--model", *_TRAINING_OPTIONS)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain with the topic's labelled messages and promote the model if it performs better."""
    messages = open_topic(spark, args.topic).read()
    model_store = ModelStore(spark, args.model)
    settings = ForestSettings(max_classes=args.max_classes)
    training.retrain_and_promote(
        _load_training_cells(spark, args), messages, model_store, settings
    ).show()


@COMMANDS.add("--captures", "--topic", "--quarantine", "--delivery", "--limit")
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish capture files as cleaned JSON messages and quarantine invalid lines."""
    sink_args = open_topic(spark, args.topic), args.quarantine, args.delivery
    if args.limit is None:
        listing = list_captures(spark, args.captures)
        lines = read_capture_files(spark, args.captures, listing=listing)
        print(
            "published: {}\nquarantined: {}".format(
                *publish_captures(lines, *sink_args)
            )
        )
    elif report := ResumableIngest(*sink_args).run_on_files(
        spark, args.captures, args.limit
    ):
        print(
            *(f"{name}: {value}" for name, value in report._asdict().items()), sep="\n"
        )
    else:
        print("no lines are left")


@COMMANDS.add("--captures", "--model", "--output", "--day")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score archived capture files with the serving model and store the predictions by day."""
    lines = read_capture_files(spark, args.captures)
    loading.backfill_scores(lines, ModelStore(spark, args.model), args.output, args.day)


@COMMANDS.add("--data", "--tables")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the prediction log into the predictions table in daily batches."""
    prediction_log = read_table(spark, args.data, "prediction_log")
    loading.merge_by_day(ResultTables(spark, args.tables), prediction_log)


@COMMANDS.add("--data", "--tables", "--complete-only")
def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the rate tables and the accuracy table from the prediction log."""
    tables = ResultTables(spark, args.tables)
    servers = read_servers(spark, args.data)
    prediction_log = read_table(spark, args.data, "prediction_log")
    publishing.publish_rates(tables, prediction_log, servers, args.complete_only)
    publishing.publish_accuracy(tables, prediction_log, read_classes(spark, args.data))


@COMMANDS.add("--data", "--tables", "--running-totals")
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Print each server's latest rates and the accuracy of the top classes."""
    tables = ResultTables.existing(spark, args.tables)
    panels.build_rate_panel(tables, read_servers(spark, args.data)).show(truncate=False)
    if args.running_totals:
        panels.build_running_totals_panel(tables).show(truncate=False)
    else:
        panels.build_accuracy_panel(tables, read_classes(spark, args.data)).show(
            truncate=False
        )


@COMMANDS.add("table", "--tables", "--format", "--option", "--mode")
def export(spark: SparkSession, args: Namespace) -> None:
    """Export a result table's current rows to files, or to a database through its connector."""
    df = ResultTables.existing(spark, args.tables)[args.table].read()
    df.write.format(args.format).options(**dict(args.option)).mode(args.mode).save()


@COMMANDS.add("--tables", "--before")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact appended batches and print folders that can be deleted. Safe while streams run."""
    for folder in ResultTables.existing(spark, args.tables).compact(args.before):
        print(folder)


@COMMANDS.add("name", "--data", "--show", "--write", epilog=_QUERY_HELP)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.write:
        result_df.write.parquet(args.write)
    else:
        result_df.show(args.show, truncate=False)
