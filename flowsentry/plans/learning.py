"""Queries for training data analysis, model training and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from flowsentry.functions.verdicts import BENIGN, has_attack_label
from flowsentry.jobs import training
from flowsentry.ml import reliability, studies
from flowsentry.ml.clustering import fit_clusters
from flowsentry.ml.examples import prepare_examples
from flowsentry.ml.explain import explain_alerts
from flowsentry.ml.store import ModelStore
from flowsentry.operators import correlations, features, labels
from flowsentry.operators.messages import parse_messages, decode_valid_flows
from flowsentry.sources.tables import read_classes, read_table
from flowsentry.sources.training_csv import (
    read_raw_training_csv,
    write_raw_training_csv,
)
from flowsentry.storage.scratch import scratch_folder


def _read_raw_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_flows")


def _read_training_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.clean_features(_read_raw_training_flows(spark, data_dir))


def _read_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_valid_flows(read_table(spark, data_dir, "flow_messages"))


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the raw training table as CSV input for the training job and return the path."""
    path = f"{scratch_folder(spark, 'training')}/csv"
    write_raw_training_csv(_read_raw_training_flows(spark, data_dir), path)
    return path


def read_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training CSV, cast the features and count missing or invalid values per row."""
    raw_flows = read_raw_training_csv(
        spark, _export_csv(spark, data_dir), multiline=True
    )
    return features.with_null_feature_count(features.type_features(raw_flows))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the training labels by frequency and compare them with the class dictionary."""
    return labels.label_index(
        _read_raw_training_flows(spark, data_dir), read_classes(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return correlations.compute_feature_correlations(
        _read_training_flows(spark, data_dir)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 75/25 train/test split of the labelled flows and return each flow's assignment."""
    split_flows = training.store_split(
        _read_raw_training_flows(spark, data_dir), scratch_folder(spark, "split")
    )
    return split_flows.select("flow_id", "flow_label", "side")


def feature_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature by traffic class."""
    typed_flows = features.type_features(
        labels.filter_labelled(_read_raw_training_flows(spark, data_dir))
    )
    return features.profile_by_class(typed_flows)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training data and live traffic."""
    return features.compute_feature_drift(
        _read_training_flows(spark, data_dir), _read_live_flows(spark, data_dir)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every feature in live traffic."""
    parsed = parse_messages(read_table(spark, data_dir, "flow_messages"))
    return features.estimate_quantiles(parsed)


def train_attack_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the training CSV and return its report."""
    csv_path = _export_csv(spark, data_dir)
    model_location = scratch_folder(spark, "model")
    return training.train_from_csv(spark, csv_path, model_location, multiline=True)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's prediction and confidence for every labelled flow."""
    return studies.holdout_predictions(
        prepare_examples(_read_training_flows(spark, data_dir))
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance to the classifier."""
    return studies.feature_importance(
        prepare_examples(_read_training_flows(spark, data_dir))
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's size and depth by cross-validation and save the best model."""
    model_store = ModelStore(spark, scratch_folder(spark, "model"))
    return training.tune_and_save(
        _read_raw_training_flows(spark, data_dir), model_store
    )


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature elimination to determine how many features the classifier needs."""
    return studies.eliminate_features(
        prepare_examples(_read_training_flows(spark, data_dir))
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with recent traffic and promote the new model only if it performs better."""
    model_store = ModelStore(spark, scratch_folder(spark, "model"))
    messages = read_table(spark, data_dir, "flow_messages")
    return training.retrain_and_promote(
        _read_raw_training_flows(spark, data_dir), messages, model_store
    )


def rare_class_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether balanced class weights improve detection of rare attacks in live traffic."""
    return studies.compare_class_weighting(
        _read_training_flows(spark, data_dir),
        _read_live_flows(spark, data_dir),
        class_names=list(read_classes(spark, data_dir).values()),
    )


def binary_attack_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live flow with its probability of being an attack of any class."""
    benign_label = read_classes(spark, data_dir)[BENIGN]
    scored = studies.attack_probabilities(
        _read_training_flows(spark, data_dir),
        _read_live_flows(spark, data_dir),
        benign_label,
    )
    return scored.select(
        "message_id",
        has_attack_label(benign_label).alias("hostile"),
        "attack_probability",
        (col("attack_probability") > 0.5).alias("flagged"),
    )


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report true and false positives in live traffic at each attack probability threshold."""
    return reliability.compute_threshold_curve(binary_attack_scores(spark, data_dir))


def verdict_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the classifier's calibration (confidence versus accuracy) on live traffic."""
    model = training.train_model(_read_raw_training_flows(spark, data_dir))
    return reliability.compute_calibration(
        model.score(_read_live_flows(spark, data_dir))
    )


def flow_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training flows by their features, ignoring labels."""
    flows = _read_training_flows(spark, data_dir)
    return (
        fit_clusters(flows)
        .assign(flows)
        .select("flow_id", "flow_label", "cluster_id", "squared_distance")
    )


def novel_flow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live flow's novelty as its distance to the nearest benign training cluster."""
    benign_label = read_classes(spark, data_dir)[BENIGN]
    benign_clusters = fit_clusters(
        _read_training_flows(spark, data_dir).where(col("flow_label") == benign_label)
    )
    return benign_clusters.assign(_read_live_flows(spark, data_dir)).select(
        "message_id",
        has_attack_label(benign_label).alias("hostile"),
        sqrt("squared_distance").alias("novelty"),
    )


def explain_attack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each live flow predicted as an attack."""
    model = training.train_model(_read_raw_training_flows(spark, data_dir))
    return explain_alerts(_read_live_flows(spark, data_dir), model)
