"""Tests for feature correlations: parity with pandas on synthetic data, and the rank aggregation plan."""

from random import Random

import pandas as pd
import pytest
from pyspark.ml.stat import Correlation

from flowsentry.operators.correlations import compute_feature_correlations
from flowsentry.operators.features import clean_features
from flowsentry.schemas import FEATURES, TRAINING_FLOWS_SCHEMA
from tests.support.build import make_df
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.test_physical_plans import get_explain_output

A, B, C = sorted(FEATURES)[:3]


def compute_correlations(spark, rows):
    return compute_feature_correlations(
        clean_features(make_df(spark, rows, TRAINING_FLOWS_SCHEMA))
    )


def test_matches_pandas_with_ties_duplicates_and_invalid_values(spark):
    rng = Random(3)
    small_values = {None: 0, "": 0, "NaN": 0, "-0.0": 0, "-2": -2, "5": 5}
    large_values = {
        str(16_000_000 + offset): 16_000_000 + offset for offset in range(3)
    }
    value_maps = {A: small_values, B: large_values, C: large_values}
    rows = [
        {"flow_id": flow_id}
        | {name: rng.choice(list(value_maps[name])) for name in value_maps}
        for flow_id in range(500)
    ]
    pandas_df = pd.DataFrame(
        [{name: value_maps[name][row[name]] for name in value_maps} for row in rows]
    )
    assert (pandas_df == pandas_df.mode().iloc[0]).all(axis=1).any()
    pearson = pandas_df.corr()
    spearman = pandas_df.corr("spearman")
    assert_same_rows(
        collect_sorted_rows(
            compute_correlations(spark, rows).dropna(
                how="all", subset=["pearson", "spearman"]
            )
        ),
        [
            (a, b, 500, pearson[a][b], spearman[a][b])
            for a, b in ((A, B), (A, C), (B, C))
        ],
    )


@pytest.mark.parametrize("size", [0, 1])
def test_correlations_are_null_for_fewer_than_two_flows(spark, size):
    correlations_df = compute_correlations(spark, [{"flow_id": 1, A: "1"}] * size)
    assert (
        collect_sorted_rows(correlations_df, "flows", "pearson", "spearman")
        == [(size, None, None)] * 210
    )


def test_flows_with_duplicate_or_null_ids_are_not_merged(spark):
    rows = [
        {"flow_id": id_, A: a, B: b}
        for id_, a, b in zip([1, 1, None, None], "1234", "1324")
    ]
    assert_same_rows(
        collect_sorted_rows(compute_correlations(spark, rows).dropna()),
        [(A, B, 4, 0.8, 0.8)],
    )


def test_only_ranks_are_shuffled_with_no_map_side_aggregation(spark, monkeypatch):
    original_corr, plans = Correlation.corr, []

    def corr_spy(vectors_df, column):
        plans.append(get_explain_output(vectors_df, "simple"))
        return original_corr(vectors_df, column)

    monkeypatch.setattr(Correlation, "corr", corr_spy)
    compute_correlations(spark, [{"flow_id": i, A: str(i)} for i in range(3)])
    assert not any("collect_list" in plan for plan in plans)
    pearson_plan, spearman_plan = plans
    assert "Exchange" not in pearson_plan
    assert "Aggregate" not in spearman_plan.partition("Exchange ")[2]
