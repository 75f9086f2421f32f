"""Queries that load the prediction tables and report on their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from flowsentry.jobs import loading
from flowsentry.jobs.system import run_system
from flowsentry.jobs.training import train_model
from flowsentry.ml.store import ModelStore
from flowsentry.operators import predictions
from flowsentry.sources.tables import read_servers, read_table
from flowsentry.storage.results import LIVE_COLUMNS, ResultTables
from flowsentry.storage.scratch import scratch_folder


def setup_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the result tables, and count each table's input rows by load outcome."""
    return loading.set_up_tables(
        ResultTables(spark, scratch_folder(spark, "results")),
        writes=read_table(spark, data_dir, "prediction_log"),
        attacks=read_table(spark, data_dir, "attack_snapshots"),
        traffic=read_table(spark, data_dir, "traffic_snapshots"),
    )


def merge_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the prediction log into the keyed table in daily batches, and return the table."""
    tables = ResultTables(spark, scratch_folder(spark, "results"))
    loading.merge_by_day(tables, read_table(spark, data_dir, "prediction_log"))
    return tables.all_predictions.read().drop(*LIVE_COLUMNS)


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log in daily batches, compact all but the latest, and report row counts."""
    tables = ResultTables(spark, scratch_folder(spark, "results"))
    write_date = to_date("written_at")
    writes = read_table(spark, data_dir, "prediction_log")
    tables.all_predictions.upsert_each(
        writes.where(predictions.has_non_null_key()), write_date
    )
    tables.compact(before=writes.agg(F.max(write_date)).first()[0])
    return loading.build_storage_report(tables.all_predictions)


def key_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and predicted attacks lost to prediction key collisions, per class."""
    return predictions.compute_key_collision_loss(
        read_table(spark, data_dir, "prediction_log")
    )


def backfill_capture_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, score the archived captures with it, and return the predictions."""
    folder = scratch_folder(spark, "backfill")
    model_store = ModelStore(spark, f"{folder}/model")
    model_store.save(train_model(read_table(spark, data_dir, "training_flows")))
    loading.backfill_scores(
        read_table(spark, data_dir, "capture_lines"), model_store, folder
    )
    return (
        loading.get_capture_predictions_table(spark, folder)
        .read()
        .select(
            "file_id",
            "line_no",
            "event_date",
            "dst_ip",
            "flow_label",
            "predicted_label",
        )
    )


def captures_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from capture lines to a per-server report."""
    return run_system(
        read_table(spark, data_dir, "capture_lines"),
        read_table(spark, data_dir, "training_flows"),
        read_servers(spark, data_dir),
        home=scratch_folder(spark, "system"),
    )
