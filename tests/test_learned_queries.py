"""Test ML queries on the sample tables for exact counts and accuracy on unseen flows."""

import math
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from flowsentry.plans.catalog import QUERIES
from flowsentry.plans.sql import with_ctes
from flowsentry.schemas import FEATURES
from tests.support.compare import assert_same_rows, run_sql

LABELLED_FLOWS_SQL = "SELECT * FROM training_flows WHERE flow_label <> ''"
VALID_MESSAGES_SQL = """
    SELECT
        message_id, sent_at,
        body ->> 'Label' AS flow_label,
        body ->> 'Destination' AS dst_ip,
        body ->> 'Timestamp' AS flow_time,
        2 * epoch_us(sent_at)
            <= (SELECT epoch_us(min(sent_at)) + epoch_us(max(sent_at)) FROM flow_messages) AS early
    FROM objects JOIN flow_messages USING (message_id)
    WHERE body IS NOT NULL
"""


@pytest.fixture
def query(spark, sample_dir):
    return lambda name: QUERIES[name](spark, sample_dir).toArrow().to_pandas()


@pytest.fixture
def sql(sample_dir):
    return lambda statement: run_sql(with_ctes(statement), sample_dir).to_pandas()


def assert_columns_match(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Assert that the rows match, comparing only the columns in ``expected``."""
    rows = (df[expected.columns].itertuples(False, None) for df in (result, expected))
    assert_same_rows(*rows)


def accuracy(predictions: pd.DataFrame) -> float:
    return (predictions.flow_label == predictions.predicted_label).mean()


def area_under_curve(scores: pd.DataFrame, score_col: str) -> float:
    labelled = scores.dropna(subset="hostile")
    is_attack = labelled.hostile.astype(bool)
    mean_rank = labelled[score_col].rank()[is_attack].mean()
    return (mean_rank - (is_attack.sum() + 1) / 2) / (~is_attack).sum()


def build_label_index(labelled: pd.DataFrame) -> dict[str, int]:
    label_counts = labelled.flow_label.value_counts()
    sorted_labels = sorted(
        label_counts.index, key=lambda label: (-label_counts[label], label)
    )
    return {label: index for index, label in enumerate(sorted_labels)}


def test_train_test_split(query, sql):
    split = query("train_test_split").sort_values("flow_id")
    assert_columns_match(split, sql(LABELLED_FLOWS_SQL)[["flow_id", "flow_label"]])
    is_test = (split.side == "test").to_numpy()
    by_label = [is_test[split.flow_label == label] for label in set(split.flow_label)]
    for group in (is_test, *np.array_split(is_test, 10), *by_label):
        assert abs(group.sum() - len(group) / 4) <= 2.2 * math.sqrt(len(group))


def test_train_attack_model(query, sql):
    (report,), labelled = query("train_attack_model").itertuples(), sql(
        LABELLED_FLOWS_SQL
    )
    assert report.labelled_rows == report.train_rows + report.test_rows == len(labelled)
    assert report.skipped_rows == len(sql("FROM training_flows")) - len(labelled)
    assert (report.class_count, report.first_class) == (
        labelled.flow_label.nunique(),
        "Benign",
    )
    assert (report.trees, report.reload_differences) == (100, 0)
    assert report.accuracy >= 0.85


def test_holdout_predictions(query, sql):
    predictions = query("holdout_predictions")
    labelled = sql(LABELLED_FLOWS_SQL)
    assert_columns_match(predictions, labelled[["flow_id", "flow_label"]])
    label_index = build_label_index(labelled)
    assert (predictions.flow_label.map(label_index) == predictions.label_index).all()
    assert (
        predictions.predicted_label.map(label_index) == predictions.prediction
    ).all()
    assert predictions.confidence.between(0, 1, inclusive="right").all()
    assert accuracy(predictions[predictions.held_out]) >= 0.85


def test_feature_importance(query):
    ranked = query("feature_importance").sort_values("importance_rank")
    assert sorted(ranked.feature) == sorted(FEATURES)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.accuracy.min() == ranked.accuracy.max() >= 0.85
    assert ranked.shuffled_accuracy.min() < ranked.accuracy.min()


def test_tune_forest(query, sql):
    grid = query("tune_forest").sort_values(["trees", "max_depth"])
    assert list(zip(grid.trees, grid.max_depth)) == [
        (20, 5),
        (20, 10),
        (100, 5),
        (100, 10),
    ]
    assert (grid.tested_rows == len(sql(LABELLED_FLOWS_SQL))).all()
    assert grid.mean_accuracy.between(grid.min_accuracy, grid.max_accuracy).all()
    assert list(grid.index[grid.chosen]) == [grid.mean_accuracy.idxmax()]
    assert grid.mean_accuracy.max() >= 0.88


def test_eliminate_features(query):
    steps = query("eliminate_features").sort_values("feature_count")
    assert (
        list(steps.feature_count) == list(steps.features.map(len)) == [5, 9, 13, 17, 21]
    )
    assert all(
        set(subset) < set(superset)
        for subset, superset in zip(steps.features, steps.features[1:])
    )
    within_tolerance = steps[steps.accuracy >= steps.accuracy.max() - 0.01]
    assert list(steps.feature_count[steps.recommended]) == [
        within_tolerance.feature_count.min()
    ]
    assert steps.accuracy[steps.feature_count >= 13].min() >= 0.85


def test_rare_class_forest(query, sql):
    classes = query("rare_class_forest")
    counts_sql = f"""
        SELECT
            class_name,
            (SELECT count(*) FROM training_flows WHERE flow_label = class_name) AS train_rows,
            (SELECT count(*) FROM ({VALID_MESSAGES_SQL}) WHERE flow_label = class_name) AS test_rows
        FROM traffic_classes
    """
    assert_columns_match(classes, sql(counts_sql))
    train_classes = classes[classes.train_rows > 0]
    assert np.allclose(
        train_classes.class_weight * train_classes.train_rows,
        train_classes.train_rows.mean(),
    )
    assert classes.weighted_recall.mean() >= max(0.7, classes.plain_recall.mean())


def test_retrain_and_promote(query, sql):
    report = query("retrain_and_promote").set_index("model")
    base_count = len(sql(LABELLED_FLOWS_SQL))
    recent = sql(f"FROM ({VALID_MESSAGES_SQL}) WHERE flow_label <> ''")
    assert report.train_rows.to_dict() == {
        "current": base_count,
        "candidate": base_count + recent.early.sum(),
    }
    assert (report.test_rows == (~recent.early).sum()).all()
    assert report.accuracy.min() >= 0.8
    should_promote = report.accuracy["candidate"] > report.accuracy["current"]
    assert report.serving.to_dict() == {
        "current": not should_promote,
        "candidate": should_promote,
    }


def test_binary_attack_scores(query, sql):
    scores = query("binary_attack_scores")
    labels_sql = f"SELECT message_id, nullif(flow_label, '') <> 'Benign' AS hostile FROM ({VALID_MESSAGES_SQL})"
    assert_columns_match(scores, sql(labels_sql))
    assert (scores.flagged == (scores.attack_probability > 0.5)).all()
    assert area_under_curve(scores, "attack_probability") >= 0.9


def test_alert_threshold_curve(query, sql):
    curve = query("alert_threshold_curve").sort_values("threshold")
    totals = curve.caught + curve.missed + curve.false_alarms + curve.passed
    assert (
        totals == len(sql(f"FROM ({VALID_MESSAGES_SQL}) WHERE flow_label <> ''"))
    ).all()
    assert (
        curve.caught.is_monotonic_decreasing
        and curve.false_alarms.is_monotonic_decreasing
    )
    assert (curve.detection_rate - curve.false_alarm_rate).max() >= 0.8


def test_verdict_calibration(query, sql):
    bins = query("verdict_calibration")
    assert bins.flows.sum() == len(
        sql(f"FROM ({VALID_MESSAGES_SQL}) WHERE flow_label <> ''")
    )
    assert (bins.mean_confidence - bins.confidence_from).between(0, 0.1).all()
    assert fmean(bins.accuracy, bins.flows) >= 0.85


def test_flow_clusters(query, sql):
    flows = query("flow_clusters").set_index("flow_id").sort_index()
    cells = sql(
        "SELECT flow_id, name, coalesce(value, 0)::DOUBLE AS value FROM training_cells"
    )
    features = cells.pivot(index="flow_id", columns="name", values="value")
    log_features = np.sign(features) * np.log1p(features.abs())
    scaled = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    assert flows.index.equals(scaled.index) and flows.cluster_id.between(0, 12).all()
    squared_distances = (
        (scaled - scaled.groupby(flows.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert flows.squared_distance.mean() == pytest.approx(
        squared_distances.mean(), rel=0.02
    )
    assert flows.squared_distance.mean() <= 8


def test_novel_flow_scores(query, sql):
    scores = query("novel_flow_scores")
    assert_columns_match(scores, sql(VALID_MESSAGES_SQL)[["message_id"]])
    assert np.isfinite(scores.novelty).all()
    assert area_under_curve(scores, "novelty") >= 0.75


def test_explain_attack_alerts(query):
    reasons = query("explain_attack_alerts")
    by_rank = reasons.pivot(
        index="message_id", columns="reason_rank", values="contribution"
    )
    assert len(by_rank) > 100 and "Benign" not in set(reasons.predicted_label)
    assert (
        (by_rank[1] > 0) & (by_rank[1] >= by_rank[2]) & (by_rank[2] >= by_rank[3])
    ).all()


def test_stream_score_messages(query, sql):
    predictions = query("stream_score_messages")
    assert_columns_match(
        predictions,
        sql(VALID_MESSAGES_SQL)[["message_id", "flow_label", "dst_ip", "flow_time"]],
    )
    assert (
        predictions.predicted_label.map(build_label_index(sql(LABELLED_FLOWS_SQL)))
        == predictions.prediction
    ).all()
    assert accuracy(predictions) >= 0.85


def test_stream_model_swap(query, sql):
    predictions = query("stream_model_swap")
    versions_sql = f"SELECT message_id, if(early, 1, 2) AS model_version FROM ({VALID_MESSAGES_SQL})"
    assert_columns_match(predictions, sql(versions_sql))
    assert all(
        accuracy(group) >= 0.8 for _, group in predictions.groupby("model_version")
    )


def test_stream_monitor_servers(query, sql):
    rates = query("stream_monitor_servers")
    counts_sql = f"""
        SELECT
            time_bucket(INTERVAL 5 SECOND, try_strptime(flow_time, '%d/%m/%Y %H:%M:%S'))
                AS window_start,
            server_ip,
            count(*) AS flows
        FROM ({VALID_MESSAGES_SQL}) JOIN servers ON server_ip = dst_ip
        WHERE regexp_full_match(flow_time, (SELECT flow_time FROM patterns))
            AND window_start IS NOT NULL
        GROUP BY ALL
    """
    assert_columns_match(rates, sql(counts_sql))
    assert (rates[["attacks", "correct"]].max(axis=1) <= rates.flows).all()
    assert rates.correct.sum() >= 0.85 * rates.flows.sum()


def test_stream_live_dashboard(query, sql):
    rates = query("stream_live_dashboard")
    expected = sql(f"""
        WITH counted AS (
            SELECT time_bucket(INTERVAL 5 SECOND, sent_at) + INTERVAL 5 SECOND AS window_end, *
            FROM ({VALID_MESSAGES_SQL}) JOIN servers ON server_ip = dst_ip
        ),
        newest AS (SELECT time_bucket(INTERVAL 5 SECOND, max(sent_at)) AS last FROM flow_messages),
        windows AS (SELECT window_end FROM counted UNION SELECT last FROM newest)
        SELECT
            window_end, server_ip, window_end = last AS is_current,
            count(message_id) / 5 AS traffic_per_sec,
            count(message_id) > 1500 AS over_limit,
            count(*) FILTER (flow_label <> 'Benign') / 5 AS hostile_per_sec
        FROM windows CROSS JOIN newest CROSS JOIN servers
        LEFT JOIN counted USING (window_end, server_ip)
        WHERE window_end <= last
        GROUP BY ALL
    """)
    assert_columns_match(rates, expected.drop(columns="hostile_per_sec"))
    merged = rates.merge(expected)
    errors = (merged.attacks_per_sec - merged.hostile_per_sec).abs()
    assert (
        len(merged) == len(rates)
        and errors.sum() <= 0.15 * merged.traffic_per_sec.sum()
    )


def test_stream_batch_rates(query, sql):
    reports = query("stream_batch_rates")
    counts_sql = f"""
        SELECT server_ip, count(message_id) AS flows
        FROM servers LEFT JOIN ({VALID_MESSAGES_SQL}) ON server_ip = dst_ip
        GROUP BY ALL
    """
    assert_columns_match(
        reports.groupby("server_ip", as_index=False).flows.sum(), sql(counts_sql)
    )
    assert reports.batch_id.nunique() > 1 and (reports.scored_per_sec > 0).all()


def test_backfill_capture_scores(query, sql):
    predictions = query("backfill_capture_scores")
    labels_sql = "SELECT file_id, line_no, cell AS flow_label FROM capture_cells WHERE title = 'Label'"
    assert_columns_match(predictions, sql(labels_sql))
    assert accuracy(predictions) >= 0.8


def test_captures_to_dashboard(query, sql):
    report = query("captures_to_dashboard")
    counts_sql = """
        SELECT server_ip, count(key) AS messages, count(DISTINCT key) AS stored_flows
        FROM servers LEFT JOIN (
            SELECT list(cell ORDER BY title) AS key
            FROM capture_cells
            WHERE title IN ('Destination', 'Source', 'Timestamp')
            GROUP BY file_id, line_no
        ) ON server_ip = key[1]
        GROUP BY ALL
    """
    assert_columns_match(report, sql(counts_sql))
    assert report.stored_correct.sum() >= 0.8 * report.stored_flows.sum()
