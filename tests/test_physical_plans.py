"""Test physical plan properties that affect performance on a large cluster."""

import io
import re
from contextlib import ExitStack, redirect_stdout

import pytest
from pyspark.sql.functions import col, count_distinct, lit
from flowsentry.operators import accuracy, captures, components, predictions, snapshots
from flowsentry.plans.catalog import QUERIES
from flowsentry.schemas import RATE_COLUMNS
from flowsentry.session import session_setting
from flowsentry.sources.tables import read_table
from flowsentry.storage.results import ResultTables
from flowsentry.storage.scratch import Steps
from tests.support.build import CLASSES, SERVER_A, at, make_attack, make_log_df, write

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8_000

HOT_KEY_ROWS = 100_000

SHUFFLE_COUNTS = {
    "attack_flows": 0,
    "decode_messages": 0,
    "snapshots_long": 0,
    "dashboard_server_rates": 0,
    "server_totals": 1,
    "server_rates": 1,
    "window_completeness": 1,
    "detection_quality": 1,
    "feature_profile_by_class": 1,
    "attacking_subnets": 2,
    "flood_windows": 2,
    "source_profiles": 2,
    "top_attackers_per_server": 2,
    "traffic_spikes": 2,
    "server_rate_percentiles": 2,
    "dashboard_accuracy_table": 2,
    "server_sweeps": 3,
    "rate_rollups": 3,
    "overload_episodes": 3,
}


def get_explain_output(df, mode: str) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name, mode="formatted": get_explain_output(
        QUERIES[name](spark, awkward_dir), mode
    )


@pytest.mark.parametrize("name, shuffles", SHUFFLE_COUNTS.items())
def test_reports_limit_shuffles_and_avoid_joins_and_python_udfs(plan, name, shuffles):
    plan_text = plan(name, "simple")
    assert plan_text.count("Exchange ") <= shuffles
    assert not re.search("Join|Cartesian|Python", plan_text)


def test_scan_pushes_down_server_filter_and_prunes_columns(plan):
    plan_text = plan("traffic_spikes")
    assert re.search(r"PushedFilters: \[In\(dst_ip", plan_text)
    assert "ReadSchema: struct<flow_time:string,dst_ip:string>" in plan_text


def test_flows_are_parsed_once_and_partially_aggregated_before_shuffle(plan):
    _, before_shuffle = plan("server_rates", "simple").split("Exchange ")
    assert "partial_count" in before_shuffle and before_shuffle.count("RLIKE") == 1


def test_top_attackers_applies_window_group_limit_before_shuffle(plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan("top_attackers_per_server", "simple")
    )


def test_compaction_sorts_once_per_task_and_scales_partitions_with_data(
    spark, folder, monkeypatch
):
    table = ResultTables(spark, folder).all_predictions
    plans = []
    write_base = table._write_base

    def write_base_spy(df):
        plans.append(get_explain_output(df.sortWithinPartitions("part"), "simple"))
        return write_base(df)

    monkeypatch.setattr(table, "_write_base", write_base_spy)
    monkeypatch.setattr("flowsentry.storage.tables.TASK_FILE_BYTES", 2_000)
    for row_count in (10, 2_000):
        table.upsert(make_log_df(spark, map(write, range(row_count))))
        table.compact()
    partitions_small, partitions_large = (
        int(re.search(r"hashpartitioning\(.*, (\d+)\)", plan)[1]) for plan in plans
    )
    assert partitions_large > 2 * partitions_small
    assert [stage.count("Sort [") for stage in plans[-1].split("Exchange ")] == [1, 1]


@pytest.fixture
def steps(spark):
    """Yield intermediate tables with auto-broadcast joins disabled and a 10 kB skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with ExitStack() as stack:
        for setting in settings.items():
            stack.enter_context(session_setting(spark, *setting))
        yield stack.enter_context(Steps(spark, "test"))


def test_hourly_aggregates_avoid_recomputing_batch(spark, steps):
    stored_df = make_log_df(spark, [write()])
    rejected_df = make_log_df(spark, [write(3_600, src_ip=None)])
    writes_df = steps.save(make_log_df(spark, [make_attack()]))
    deltas_df = predictions.compute_hourly_deltas(
        stored_df, writes_df, CLASSES, rejected_df
    )
    plan_text = get_explain_output(deltas_df, "simple")
    assert plan_text.count("FileScan") == 2 and "SortAggregate" not in plan_text
    leaderboards_df = accuracy.build_hourly_leaderboards(
        deltas_df.drop("hour"), deltas_df
    )
    assert "Subquery" not in get_explain_output(leaderboards_df, "simple")


def test_hub_node_edges_use_skew_join(spark, steps):
    hub_edges_df = spark.range(1, HOT_KEY_ROWS).selectExpr(
        "id AS node", "least(id - 1, 1) AS parent"
    )
    edges_df = steps.save(hub_edges_df)
    compressed_df = components._compress_paths(
        edges_df, steps.save(components._find_min_parents(edges_df))
    )
    next_edges_df = components._canonicalize_edges(compressed_df)
    assert set(next_edges_df.toArrow()["parent"].to_pylist()) == {0}
    assert "skew=true" in get_explain_output(next_edges_df, "simple")


def test_hot_key_collisions_use_skew_join(spark, steps):
    last_write_df = make_log_df(spark, [write(write_id=HOT_KEY_ROWS)])
    columns = {name: lit(str(value)) for name, value in make_attack().items()}
    flood_df = spark.range(HOT_KEY_ROWS).withColumns(columns | {"write_id": col("id")})
    flood_df = flood_df.select(
        *(flood_df[name].cast(dtype) for name, dtype in last_write_df.dtypes)
    )
    loss_df = predictions.compute_key_collision_loss(
        steps.save(flood_df.union(last_write_df))
    )
    assert sorted(loss_df.collect()) == [
        ("Benign", 1, 0, 1, 0, 0),
        ("Flood", HOT_KEY_ROWS, 0, 0, HOT_KEY_ROWS, HOT_KEY_ROWS),
    ]
    assert "skew=true" in get_explain_output(loss_df, "simple")


def test_snapshots_with_same_timestamp_use_skew_join(spark, steps):
    def make_tied_snapshots(count, rate):
        rates = (lit(rate).cast("float").alias(name) for name in RATE_COLUMNS.values())
        taken_at = lit(str(at(0))).cast("timestamp_ntz").alias("taken_at")
        return steps.save(
            spark.range(count).toDF("snapshot_id").select("*", taken_at, *rates)
        )

    shares_df = snapshots.attack_share(
        make_tied_snapshots(2, 10),
        make_tied_snapshots(HOT_KEY_ROWS, 40),
        {SERVER_A: "a"},
    )
    grouped = shares_df.groupBy("attack_snapshot_id", "attack_share")
    counts_df = grouped.agg(count_distinct("snapshot_id"))
    assert counts_df.collect() == [(1, 0.25, HOT_KEY_ROWS)]
    assert "skew=true" in get_explain_output(counts_df, "simple")
