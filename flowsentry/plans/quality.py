"""Queries that evaluate the deployed model's performance."""

from pyspark.sql import DataFrame, SparkSession

from flowsentry.jobs import publishing
from flowsentry.operators import accuracy, predictions, sessions
from flowsentry.sources.tables import read_classes, read_servers, read_table
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import scratch_folder


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = read_table(spark, data_dir, "prediction_log")
    return accuracy.with_predicted_label(flows, read_classes(spark, data_dir))


def dashboard_accuracy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's accuracy panel from the latest write for each prediction key."""
    latest_writes = predictions.get_latest_writes(
        read_table(spark, data_dir, "prediction_log")
    )
    labeled_flows = accuracy.with_predicted_label(
        latest_writes, read_classes(spark, data_dir)
    )
    return accuracy.format_accuracy_panel(accuracy.class_totals(labeled_flows))


def top_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for the top six classes by frequency and by correct predictions."""
    return accuracy.rank_top_classes(accuracy.class_totals(_verdicts(spark, data_dir)))


def overall_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy for the top six classes, all classes and the majority-class baseline."""
    return accuracy.overall_accuracy(accuracy.class_totals(_verdicts(spark, data_dir)))


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative accuracy per class over event time."""
    return accuracy.compute_running_accuracy(_verdicts(spark, data_dir))


def accuracy_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the accuracy table, one row per batch of writes, and return it."""
    tables = ResultTables(spark, scratch_folder(spark, "results"))
    writes = read_table(spark, data_dir, "prediction_log")
    publishing.publish_accuracy(tables, writes, read_classes(spark, data_dir))
    return tables.pred_accuracy.read()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of true versus predicted classes."""
    return accuracy.compute_confusion_matrix(_verdicts(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision, recall and F1 per class."""
    classes = read_classes(spark, data_dir)
    labeled_flows = accuracy.with_predicted_label(
        read_table(spark, data_dir, "prediction_log"), classes
    )
    return accuracy.compute_daily_precision_recall(labeled_flows, classes)


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detected attacks, missed attacks and false positives per server and day."""
    flows = read_table(spark, data_dir, "prediction_log")
    servers = read_servers(spark, data_dir)
    classes = read_classes(spark, data_dir)
    return accuracy.detection_quality(flows, servers, classes)


def detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's time to detection for each true attack incident."""
    flows = read_table(spark, data_dir, "prediction_log")
    return sessions.compute_detection_delays(flows, read_classes(spark, data_dir))


def scoring_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency of scoring and writing flows, by hour."""
    return predictions.compute_scoring_lag(
        read_table(spark, data_dir, "prediction_log")
    )
