"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np

from flowsentry.operators import sketches
from flowsentry.operators.features import QUANTILES, estimate_quantiles
from flowsentry.plans.catalog import QUERIES
from flowsentry.plans.sql import with_ctes
from flowsentry.schemas import FEATURES
from tests.support.build import SERVER_A, SERVERS, flow_time
from tests.support.compare import collect_dicts, collect_sorted_rows, run_sql


def index_by_key(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(rows_by_key) == len(rows) > 0
    return rows_by_key


def get_exact_results(
    query: str, data_dir: str, *key_columns: str
) -> dict[tuple, dict]:
    return index_by_key(run_sql(with_ctes(query), data_dir).to_pylist(), *key_columns)


def get_estimated_results(
    spark, query_name: str, data_dir: str, *key_columns: str
) -> dict[tuple, dict]:
    return index_by_key(
        collect_dicts(QUERIES[query_name](spark, data_dir)), *key_columns
    )


def is_within_tolerance(estimate: int, true_count: int, rel_tol: float) -> bool:
    return abs(estimate - true_count) <= max(3, rel_tol * true_count)


def test_approx_distinct_sources(spark, data_dir):
    key_columns = "grain", "period_start", "server_ip"
    query = """
        SELECT
            grain, date_trunc(grain, event_time) AS period_start, server_ip,
            count(*) AS flows,
            count(DISTINCT src_ip) AS sources,
            count(DISTINCT src_ip) FILTER (is_attack) AS attackers
        FROM listed, (VALUES ('hour'), ('day')) AS grains(grain)
        GROUP BY ALL
    """
    expected = get_exact_results(query, data_dir, *key_columns)
    result = get_estimated_results(
        spark, "approx_distinct_sources", data_dir, *key_columns
    )
    assert result.keys() == expected.keys()
    for period, row in result.items():
        assert row["flows"] == expected[period]["flows"]
        assert is_within_tolerance(row["sources"], expected[period]["sources"], 0.05)
        assert is_within_tolerance(
            row["attackers"], expected[period]["attackers"], 0.05
        )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    flows_df = spark.range(300_000).selectExpr(
        f"if(id % 2 = 0, '{flow_time(0)}', '{flow_time(-1)}') AS flow_time",
        "string(id div 3) AS src_ip",
        f"'{SERVER_A}' AS dst_ip",
        "float(id < 30000) AS prediction",
    )
    hourly_df = sketches.build_hourly_source_sketches(flows_df, SERVERS)
    assert all(
        len(sketch) < 2**15 for (sketch,) in collect_sorted_rows(hourly_df, "sources")
    )
    for row in collect_dicts(sketches.estimate_distinct_sources(hourly_df)):
        assert is_within_tolerance(
            row["sources"], 100_000, 0.05
        ) and is_within_tolerance(row["attackers"], 10_000, 0.05)


def test_stream_approx_attackers(spark, data_dir):
    key_columns = "window_start", "server_ip"
    query = """
        SELECT
            date_trunc('minute', event_time) - to_minutes(back) AS window_start, server_ip,
            count(*) AS attacks, count(DISTINCT src_ip) AS attackers
        FROM listed, range(10) AS minutes(back)
        WHERE is_attack AND src_ip IS NOT NULL
        GROUP BY ALL
    """
    expected = get_exact_results(query, data_dir, *key_columns)
    result = get_estimated_results(
        spark, "stream_approx_attackers", data_dir, *key_columns
    )
    assert result.keys() == expected.keys()
    for window, row in result.items():
        assert row["attacks"] == expected[window]["attacks"]
        assert is_within_tolerance(row["attackers"], expected[window]["attackers"], 0.1)


def test_approx_heavy_sources(spark, data_dir):
    query = """
        SELECT src_ip, count(*) AS attacks, sum(count(*)) OVER ()::BIGINT AS total_attacks
        FROM verdicts
        WHERE is_attack AND src_ip IS NOT NULL
        GROUP BY src_ip
        QUALIFY attacks >= 0.002 * total_attacks
    """
    result = get_estimated_results(spark, "approx_heavy_sources", data_dir, "src_ip")
    assert result == get_exact_results(query, data_dir, "src_ip")


def test_approx_feature_quantiles(spark, data_dir):
    query = """
        SELECT name AS feature, list(value ORDER BY value) AS ascending
        FROM message_cells
        WHERE is_feature AND value IS NOT NULL
        GROUP BY name
    """
    expected = get_exact_results(query, data_dir, "feature")
    result = get_estimated_results(
        spark, "approx_feature_quantiles", data_dir, "feature"
    )
    assert result.keys() == expected.keys()
    for feature, row in result.items():
        values = np.array(expected[feature]["ascending"])
        assert row["value_count"] == len(values)
        for name, probability in QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.005 * len(values) + 1
            )


def test_quantiles_stay_accurate_at_high_cardinality(spark):
    num_rows, (populated_feature, *null_features) = 200_000, FEATURES
    flows_df = spark.range(num_rows).selectExpr(
        f"float(id * 7919 % {num_rows}) AS {populated_feature}",
        *(f"float(NULL) AS {name}" for name in null_features),
    )
    result = index_by_key(collect_dicts(estimate_quantiles(flows_df)), "feature")
    for name, probability in QUANTILES.items():
        assert (
            abs(result[populated_feature,][name] - probability * num_rows)
            <= 0.005 * num_rows
        )
    assert (
        result[null_features[0],]["value_count"],
        result[null_features[0],]["p50"],
    ) == (0, None)


def test_closed_windows_drop_only_late_flows(spark, data_dir):
    key_columns = "window_start", "server_ip"
    query = """
        SELECT
            window_start, server_ip, count(*) AS flows, count(*) FILTER (is_attack) AS attacks,
            count(*) FILTER (seen - event_time <= INTERVAL 10 SECOND) AS punctual
        FROM (SELECT *, max(event_time) OVER (ORDER BY written_at) AS seen FROM listed)
        WHERE window_start + INTERVAL 15 SECOND <= (SELECT max(event_time) FROM listed)
        GROUP BY ALL
    """
    expected = get_exact_results(query, data_dir, *key_columns)
    result = get_estimated_results(
        spark, "stream_closed_windows", data_dir, *key_columns
    )
    assert result.keys() <= expected.keys()
    for window, expected_row in expected.items():
        assert (
            expected_row["punctual"]
            <= result.get(window, {"flows": 0})["flows"]
            <= expected_row["flows"]
        )
    for window, row in result.items():
        dropped_flows = expected[window]["flows"] - row["flows"]
        assert 0 <= expected[window]["attacks"] - row["attacks"] <= dropped_flows
