"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from flowsentry.plans.catalog import QUERIES
from flowsentry.plans.sql import build_statements
from tests.support.awkward import write_tables
from tests.support.compare import assert_matches_sql

STATEMENTS = build_statements()

# Queries that must return rows even when there are no flows, plus some iterative queries.
FLOW_INDEPENDENT_QUERIES = [
    "adaptive_rate_limits",
    "dashboard_accuracy_table",
    "dashboard_server_rates",
    "numeric_cleaning_report",
    "overall_accuracy",
    "server_totals",
    "setup_result_tables",
    "attack_campaigns",
    "stream_server_rates",
    "resumable_ingest",
    "compact_predictions",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), STATEMENTS[name], sample_dir)
