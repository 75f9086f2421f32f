"""End-to-end pipeline job."""

from pyspark.sql import DataFrame

from flowsentry.jobs.dashboard import build_server_summary
from flowsentry.jobs.ingest import publish_captures
from flowsentry.jobs.training import train_model
from flowsentry.ml.forest import ForestSettings
from flowsentry.ml.store import ModelStore
from flowsentry.schemas import Servers
from flowsentry.sources.topics import FolderTopic
from flowsentry.streaming.monitor import ServerMonitor


def run_system(
    capture_lines: DataFrame,
    raw_training_df: DataFrame,
    servers: Servers,
    home: str,
    delivery_id: str = "captures",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Create tables, train a model, publish and stream-score captures, and summarize per server.

    All data is stored under ``home``. Each stage is atomic and completed stages are skipped, so
    repeating the call resumes an interrupted run. To ingest more captures, call it again with a
    new ``delivery_id``.
    """
    spark = capture_lines.sparkSession
    model_store = ModelStore(spark, f"{home}/model")
    topic = FolderTopic(spark, f"{home}/topic")
    monitor = ServerMonitor(spark, f"{home}/results", model_store, servers)

    monitor.tables.create()
    if not model_store.serving_version():
        model_store.save(train_model(raw_training_df, settings))
    publish_captures(capture_lines, topic, f"{home}/rejected_lines", delivery_id)
    monitor.start(topic.stream(), batch_seconds=None).awaitTermination()
    return build_server_summary(monitor.tables, topic.read(), servers)
