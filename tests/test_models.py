"""Test classifier training, explanation and evaluation on small synthetic datasets."""

from random import Random

import pytest
from flowsentry.ml import forest, reliability
from flowsentry.ml.examples import prepare_examples
from flowsentry.ml.explain import explain_alerts
from flowsentry.ml.forest import ForestSettings, fit_forest, forest_fitter
from flowsentry.operators.features import clean_features
from flowsentry.operators.messages import decode_valid_flows
from flowsentry.schemas import FEATURE_HEADERS, FEATURES, TRAINING_FLOWS_SCHEMA
from flowsentry.sources.training_csv import read_raw_training_csv
from tests.support.build import (
    make_capture,
    make_df,
    messages,
    make_record,
    make_separable_training_rows,
)
from tests.support.compare import collect_sorted_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=5)


def make_raw_training_df(spark, rows=None):
    return make_df(
        spark,
        make_separable_training_rows() if rows is None else rows,
        TRAINING_FLOWS_SCHEMA,
    )


def make_overlapping_examples(spark):
    rng, rows = Random(1), []
    for i in range(400):
        values = {name: str(rng.gauss(i % 3, 2)) for name in FEATURES}
        rows.append({"flow_id": i, "flow_label": "abc"[i % 3], **values})
    return prepare_examples(clean_features(make_raw_training_df(spark, rows)))


def predict_probabilities(model, examples):
    return collect_sorted_rows(model.score(examples.rows), "flow_id", "probabilities")


def test_training_columns_are_selected_by_header_name(spark, tmp_path):
    flow = make_record("Flood") | {"Active Min": "err"}
    (tmp_path / "a.csv").write_text(
        "\n".join(make_capture([flow], ["Label", "Port", *FEATURE_HEADERS]))
    )
    raw_df = read_raw_training_csv(spark, str(tmp_path))
    assert collect_sorted_rows(raw_df, "flow_label", "active_min", "fwd_pkts_s") == [
        ("Flood", "err", "1000.0")
    ]


def test_missing_training_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(make_capture([make_record()], ["Label", *FEATURE_HEADERS[1:]]))
    )
    with pytest.raises(ValueError, match=FEATURE_HEADERS[0]):
        read_raw_training_csv(spark, str(tmp_path))


def test_classes_are_indexed_by_frequency_then_code_point(spark):
    labels = ["z", "z", "\U0001f600", "Ａ", "a", "B", "", None]
    rows = [{"flow_id": i, "flow_label": label} for i, label in enumerate(labels)]
    examples = prepare_examples(clean_features(make_raw_training_df(spark, rows)))
    assert examples.class_names == ("z", "B", "a", "Ａ", "\U0001f600")
    with pytest.raises(ValueError, match="distinct labels"):
        prepare_examples(clean_features(make_raw_training_df(spark, rows[-2:])))


def test_fit_on_cached_feature_subset_matches_standalone_fit(spark):
    examples = make_overlapping_examples(spark)
    settings = ForestSettings(trees=5, features=FEATURES[::-3])
    with forest_fitter(examples, SMALL_FOREST_SETTINGS) as fit:
        model = fit(settings)
    assert predict_probabilities(model, examples) == predict_probabilities(
        fit_forest(examples, settings), examples
    )


def test_alert_is_attributed_to_only_informative_feature(spark, folder):
    constant_features = dict.fromkeys(set(FEATURES) - {"active_min"}, "1")
    train_df = clean_features(
        make_raw_training_df(
            spark, [row | constant_features for row in make_separable_training_rows()]
        )
    )
    model = fit_forest(prepare_examples(train_df), ForestSettings(trees=1))
    live_df = decode_valid_flows(messages(spark, [make_record(), make_record("Sweep")]))
    reasons_df = explain_alerts(live_df, model, reasons=2)
    columns = "reason_rank", "message_id", "feature", "feature_value", "contribution"
    first, second = collect_sorted_rows(reasons_df, *columns)

    model.forest.save(f"{folder}/forest")
    nodes_df = spark.read.parquet(f"{folder}/forest/data").select("nodeData.*")
    root_counts = nodes_df.where("id = 0").first().impurityStats
    assert first == (
        1,
        1,
        "active_min",
        100_000.0,
        pytest.approx(1 - root_counts[2] / sum(root_counts)),
    )
    assert second[-1] == 0


def test_threshold_curve_flags_only_scores_strictly_above_threshold(spark):
    scores = [(True, 1.0), (True, 0.5), (False, 0.75), (False, 0.0), (None, 0.9)]
    scores_df = make_df(spark, scores, "hostile boolean, attack_probability double")
    assert collect_sorted_rows(
        reliability.compute_threshold_curve(scores_df, steps=2)
    ) == [
        (0.5, 1, 1, 1, 1, 0.5, 0.5, 0.5),
        (0.0, 2, 0, 1, 1, 2 / 3, 1.0, 0.5),
    ]


def test_calibration_compares_confidence_with_accuracy(spark):
    predictions = [
        ("a", "a", 1.0),
        ("a", "b", 0.5),
        ("a", "a", 0.25),
        (None, "a", 0.25),
    ]
    predictions_df = make_df(
        spark,
        predictions,
        "flow_label string, predicted_label string, confidence double",
    )
    assert collect_sorted_rows(
        reliability.compute_calibration(predictions_df, bands=2)
    ) == [
        (0.0, 1, 0.25, 1.0, -0.75),
        (0.5, 2, 0.75, 0.5, 0.25),
    ]
