"""Subcommands for streaming jobs. A job resumes when restarted with the same locations."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flowsentry.cli.options import CommandRegistry
from flowsentry.ml.store import ModelStore
from flowsentry.schemas import PREDICTION_LOG_SCHEMA, RATE_SNAPSHOTS_SCHEMA
from flowsentry.sources.capture_files import watch_capture_files
from flowsentry.sources.tables import read_classes, read_servers, read_table
from flowsentry.sources.topics import (
    RATE_CAP,
    BatchLimit,
    FolderTopic,
    Topic,
    open_topic,
)
from flowsentry.storage.files import watch_appended
from flowsentry.streaming import alerts, delivery, metrics, scoring
from flowsentry.streaming.ingest import CaptureIngest
from flowsentry.streaming.job import StreamJob
from flowsentry.streaming.monitor import LiveRates, ServerMonitor

COMMANDS = CommandRegistry()

_TRIGGER_OPTIONS = "--batch-seconds", "--once"
_TOPIC_OPTIONS = "--topic", "--topic-partitions", "--rate-cap", "--batch-bytes"
_TOPIC_STREAM_OPTIONS = *_TOPIC_OPTIONS, *_TRIGGER_OPTIONS
_FILE_STREAM_OPTIONS = "--source", "--batch-bytes", *_TRIGGER_OPTIONS


def _run(job: StreamJob, source: DataFrame | Topic, args: Namespace) -> None:
    job.start(source, None if args.once else args.batch_seconds).awaitTermination()


def _open_topic_from_options(spark: SparkSession, args: Namespace) -> Topic:
    rate_cap = args.rate_cap or RATE_CAP
    batch_seconds = args.batch_seconds
    batch_limit = BatchLimit(
        rate_cap, args.topic_partitions, batch_seconds, args.batch_bytes
    )
    return open_topic(spark, args.topic, batch_limit)


def _run_on_topic(job: StreamJob, args: Namespace) -> None:
    _run(job, _open_topic_from_options(job.spark, args), args)


def _run_on_scored_flows(job: StreamJob, args: Namespace) -> None:
    flows = watch_appended(
        job.spark, args.source, PREDICTION_LOG_SCHEMA, args.batch_bytes
    )
    _run(job, flows, args)


@COMMANDS.add("--captures", "--topic", "--output", "--batch-bytes", *_TRIGGER_OPTIONS)
def watch_captures(spark: SparkSession, args: Namespace) -> None:
    """Publish capture files as they are moved into a folder."""
    job = CaptureIngest(spark, args.output, open_topic(spark, args.topic))
    _run(job, watch_capture_files(spark, args.captures, args.batch_bytes), args)


@COMMANDS.add("--model", "--data", "--tables", *_TOPIC_STREAM_OPTIONS)
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages and update the predictions, rates and accuracy tables."""
    model_store = ModelStore(spark, args.model)
    servers = read_servers(spark, args.data)
    _run_on_topic(ServerMonitor(spark, args.tables, model_store, servers), args)


@COMMANDS.add("--model", "--data", "--tables", *_TOPIC_STREAM_OPTIONS)
def live_rates(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages and update only the dashboard's rate panel and its history."""
    model_store = ModelStore(spark, args.model)
    servers = read_servers(spark, args.data)
    _run_on_topic(LiveRates(spark, args.tables, model_store, servers), args)


@COMMANDS.add("--model", "--output", *_TOPIC_STREAM_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages and append one prediction per message."""
    model_store = ModelStore(spark, args.model)
    _run_on_topic(scoring.MessageScoring(spark, args.output, model_store), args)


@COMMANDS.add("--model", "--data", "--output", *_TOPIC_STREAM_OPTIONS)
def measure_pace(spark: SparkSession, args: Namespace) -> None:
    """Score the topic's messages and record each batch's throughput, overall and per server."""
    model_store = ModelStore(spark, args.model)
    servers = read_servers(spark, args.data)
    _run_on_topic(scoring.BatchRates(spark, args.output, model_store, servers), args)


@COMMANDS.add("--forward-to", "--output", *_TOPIC_STREAM_OPTIONS)
def drop_resent(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the topic's messages and forward them to another topic."""
    source = _open_topic_from_options(spark, args)
    sink = open_topic(spark, args.forward_to)
    if args.rate_cap and isinstance(source, FolderTopic):
        raise ValueError(
            "drop-resent takes whole files from a folder; use --batch-bytes"
        )
    _run(delivery.MessageDeduplicator(spark, args.output, sink), source.stream(), args)


@COMMANDS.add("--forward-to", "--output", *_TOPIC_OPTIONS, "--batch-seconds")
def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Forward a topic's backlog in offset order, in rate-limited batches, then exit."""
    job = delivery.BacklogCatchUp(
        spark, args.output, open_topic(spark, args.forward_to)
    )
    job.start(
        _open_topic_from_options(spark, args), batch_seconds=None
    ).awaitTermination()


@COMMANDS.add("--tables", *_FILE_STREAM_OPTIONS)
def track_predictions(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming scored flows into the predictions table."""
    _run_on_scored_flows(metrics.PredictionUpserts(spark, args.tables), args)


@COMMANDS.add("--data", "--tables", *_FILE_STREAM_OPTIONS)
def track_stored_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Load the prediction log, upsert incoming scored flows, and record hourly accuracy."""
    job = metrics.StoredAccuracy(spark, args.tables, read_classes(spark, args.data))
    job.load(read_table(spark, args.data, "prediction_log"))
    _run_on_scored_flows(job, args)


@COMMANDS.add("--data", "--output", *_FILE_STREAM_OPTIONS)
def track_rates(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-server rates from incoming scored flows. Late data updates its window."""
    servers = read_servers(spark, args.data)
    _run_on_scored_flows(metrics.ServerRates(spark, args.output, servers), args)


@COMMANDS.add("--data", "--output", *_FILE_STREAM_OPTIONS)
def close_windows(spark: SparkSession, args: Namespace) -> None:
    """Append each server's final window counts once, after waiting for late scored flows."""
    servers = read_servers(spark, args.data)
    _run_on_scored_flows(metrics.ClosedWindows(spark, args.output, servers), args)


@COMMANDS.add("--data", "--output", *_FILE_STREAM_OPTIONS)
def track_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Maintain running per-class accuracy from incoming scored flows."""
    classes = read_classes(spark, args.data)
    _run_on_scored_flows(metrics.RunningAccuracy(spark, args.output, classes), args)


@COMMANDS.add("--data", "--output", *_FILE_STREAM_OPTIONS)
def track_attackers(spark: SparkSession, args: Namespace) -> None:
    """Maintain distinct-count sketches of each server's attackers from incoming scored flows."""
    servers = read_servers(spark, args.data)
    _run_on_scored_flows(metrics.AttackerEstimates(spark, args.output, servers), args)


@COMMANDS.add("--output", *_FILE_STREAM_OPTIONS)
def track_sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain attack sessions per source and destination from incoming scored flows."""
    _run_on_scored_flows(alerts.AttackSessions(spark, args.output), args)


@COMMANDS.add("--data", "--output", "--source", *_TRIGGER_OPTIONS)
def track_overloads(spark: SparkSession, args: Namespace) -> None:
    """Raise and clear overload alerts from incoming traffic snapshots."""
    job = alerts.OverloadAlerts(spark, args.output, read_servers(spark, args.data))
    _run(job, watch_appended(spark, args.source, RATE_SNAPSHOTS_SCHEMA), args)
