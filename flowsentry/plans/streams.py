"""Queries that replay a table through a streaming job and return the job's stored output.

Each table is replayed in several micro-batches, and the job is restarted after the first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flowsentry.jobs.training import train_model
from flowsentry.ml.examples import prepare_examples
from flowsentry.ml.forest import fit_forest
from flowsentry.ml.store import ModelStore
from flowsentry.operators.features import clean_features
from flowsentry.session import run_concurrently
from flowsentry.sources.replay import (
    DELIVERIES,
    Replay,
    replay_by_time,
    replay_captures,
)
from flowsentry.sources.tables import read_classes, read_servers, read_table, table_path
from flowsentry.sources.topics import RATE_CAP, BatchLimit, FolderTopic
from flowsentry.storage.results import LIVE_COLUMNS
from flowsentry.storage.scratch import scratch_folder
from flowsentry.streaming import alerts, delivery, metrics, scoring
from flowsentry.streaming.ingest import CaptureIngest
from flowsentry.streaming.monitor import LiveRates, ServerMonitor


def _replay_log(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Stage the prediction log for replay by write time, selecting only ``columns`` if given."""
    return replay_by_time(
        read_table(spark, data_dir, "prediction_log"), "written_at", columns
    )


def _replay_messages(
    spark: SparkSession, data_dir: str, deliveries: int = DELIVERIES
) -> Replay:
    messages = read_table(spark, data_dir, "flow_messages")
    return replay_by_time(messages, "sent_at", deliveries=deliveries)


def _build_trained_model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    model_store = ModelStore(spark, scratch_folder(spark, "model"))
    model_store.save(train_model(read_table(spark, data_dir, "training_flows")))
    return model_store


def stream_ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish capture files as they arrive; count published and quarantined lines per file."""
    folder = scratch_folder(spark, "ingest")
    lines = read_table(spark, data_dir, "capture_lines")
    job = CaptureIngest(spark, folder, FolderTopic(spark, f"{folder}/topic"))
    replay_captures(lines).play_with_restart(job.start)
    published_by_file = job.topic.read().groupBy(
        col("topic_partition").alias("file_id")
    )
    return (
        lines.groupBy("file_id")
        .agg((count("*") - 1).alias("data_lines"))
        .join(published_by_file.agg(count("*").alias("published")), "file_id", "left")
        .join(job.rejected().groupBy("file_id").count(), "file_id", "left")
        .withColumnRenamed("count", "quarantined")
        .fillna(0)
    )


def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with a saved model; return the stored predictions."""
    model_store = _build_trained_model_store(spark, data_dir)
    job = scoring.MessageScoring(spark, scratch_folder(spark, "scoring"), model_store)
    _replay_messages(spark, data_dir).play_with_restart(job.start)
    return job.verdicts().drop("model_version")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first half of the messages, then restart with a model fitted on all examples."""
    examples = prepare_examples(
        clean_features(read_table(spark, data_dir, "training_flows"))
    )
    model_store = ModelStore(spark, scratch_folder(spark, "model"))
    job = scoring.MessageScoring(spark, scratch_folder(spark, "scoring"), model_store)
    fit_tasks = (
        partial(fit_forest, train_set) for train_set in (examples.split()[0], examples)
    )
    with _replay_messages(spark, data_dir, deliveries=2) as replay:
        for batch_id, model in enumerate(run_concurrently(spark, fit_tasks)):
            model_store.save(model)
            replay.play(job.start, up_to=batch_id)
    return job.verdicts().select(
        "message_id", "model_version", "flow_label", "predicted_label"
    )


def stream_monitor_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitoring stream; return rates and correct prediction counts per window."""
    model_store = _build_trained_model_store(spark, data_dir)
    servers = read_servers(spark, data_dir)
    job = ServerMonitor(spark, scratch_folder(spark, "results"), model_store, servers)
    _replay_messages(spark, data_dir).play_with_restart(job.start)
    return job.rates().select(
        "window_start",
        "server_ip",
        "flows",
        "traffic_per_sec",
        "attacks",
        "attacks_per_sec",
        "correct",
    )


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the rate-limited topic; return the rate panel's current and previous windows."""
    model_store = _build_trained_model_store(spark, data_dir)
    servers = read_servers(spark, data_dir)
    job = LiveRates(spark, scratch_folder(spark, "results"), model_store, servers)
    _replay_messages(spark, data_dir).as_topic().play_with_restart(job.start)
    return job.rates()


def stream_batch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-server rates and scoring throughput for each batch, using wall-clock time."""
    model_store = _build_trained_model_store(spark, data_dir)
    servers = read_servers(spark, data_dir)
    job = scoring.BatchRates(spark, scratch_folder(spark, "pace"), model_store, servers)
    _replay_messages(spark, data_dir).play_with_restart(job.start)
    return job.reports()


def stream_backlog_catchup(
    spark: SparkSession, data_dir: str, rate_cap: int = RATE_CAP
) -> DataFrame:
    """Consume the topic backlog under the rate limit; summarize the batches per topic partition."""
    topic = FolderTopic(
        spark, table_path(data_dir, "flow_messages"), BatchLimit(rate_cap)
    )
    job = delivery.BacklogCatchUp(spark, scratch_folder(spark, "backlog"))
    job.work_off(topic, max_batches=1)
    job.work_off(topic)
    return (
        job.offset_ranges()
        .groupBy("topic_partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("readable").alias("readable"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            count("*").alias("batches"),
            F.max("messages").alias("largest_batch"),
        )
    )


def stream_drop_resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by payload; return each payload's occurrence count and timestamps."""
    folder = scratch_folder(spark, "resends")
    job = delivery.MessageDeduplicator(
        spark, folder, FolderTopic(spark, f"{folder}/forwarded")
    )
    _replay_messages(spark, data_dir).play_with_restart(job.start)
    return job.copies()


def stream_server_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-server rates incrementally, including late flows; return the rates table."""
    job = metrics.ServerRates(
        spark, scratch_folder(spark, "rates"), read_servers(spark, data_dir)
    )
    _replay_log(spark, data_dir, "flow_time", "dst_ip", "prediction").play_with_restart(
        job.start
    )
    return job.rates()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each server's window counts once, using a ten-second watermark for late flows."""
    servers = read_servers(spark, data_dir)
    job = metrics.ClosedWindows(spark, scratch_folder(spark, "windows"), servers)
    _replay_log(spark, data_dir, "flow_time", "dst_ip", "prediction").play_with_restart(
        job.start
    )
    return job.windows()


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals and accuracy per class across batches, and flag the top six."""
    classes = read_classes(spark, data_dir)
    job = metrics.RunningAccuracy(spark, scratch_folder(spark, "accuracy"), classes)
    _replay_log(spark, data_dir, "flow_label", "prediction").play_with_restart(
        job.start
    )
    return job.totals()


def stream_upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of scored flows into the keyed predictions table, and return it."""
    job = metrics.PredictionUpserts(spark, scratch_folder(spark, "results"))
    _replay_log(spark, data_dir).play_with_restart(job.start)
    return job.table.read().drop(*LIVE_COLUMNS)


def stream_stored_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first day's predictions and stream the rest; return the stored accuracy by hour."""
    writes = read_table(spark, data_dir, "prediction_log")
    write_date = col("written_at").cast("date")
    is_first_day = write_date == lit(writes.agg(F.min(write_date)).first()[0])
    classes = read_classes(spark, data_dir)
    job = metrics.StoredAccuracy(spark, scratch_folder(spark, "results"), classes)
    job.load(writes.where(is_first_day))
    replay_by_time(writes.where(~is_first_day), "written_at").play_with_restart(
        job.start
    )
    return job.hourly_panels()


def stream_approx_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct attackers per server over a ten-minute window sliding every minute."""
    servers = read_servers(spark, data_dir)
    job = metrics.AttackerEstimates(spark, scratch_folder(spark, "attackers"), servers)
    replay = _replay_log(spark, data_dir, "flow_time", "src_ip", "dst_ip", "prediction")
    replay.play_with_restart(job.start)
    return job.estimates()


def stream_attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of predicted attacks by source and destination."""
    job = alerts.AttackSessions(spark, scratch_folder(spark, "sessions"))
    replay = _replay_log(spark, data_dir, "flow_time", "src_ip", "dst_ip", "prediction")
    replay.play_with_restart(job.start)
    return job.sessions()


def stream_overload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a server exceeds the overload threshold, and clear it on recovery."""
    traffic = read_table(spark, data_dir, "traffic_snapshots")
    servers = read_servers(spark, data_dir)
    job = alerts.OverloadAlerts(spark, scratch_folder(spark, "alerts"), servers)
    replay_by_time(traffic, "taken_at").play_with_restart(job.start)
    return job.alerts()
