"""Tests that batch jobs are idempotent and modify only the targeted data."""

from datetime import date

import pytest

from flowsentry.jobs import dashboard, loading, publishing
from flowsentry.jobs.system import run_system
from flowsentry.ml.forest import ForestSettings
from flowsentry.schemas import RATE_SNAPSHOTS_SCHEMA, TRAINING_FLOWS_SCHEMA
from flowsentry.sources.tables import read_servers
from flowsentry.storage.results import ResultTables
from flowsentry.storage.tables import read_stored_table
from tests.support.awkward import write_tables
from tests.support.build import (
    CLASSES,
    SERVER_A,
    SERVER_B,
    SERVERS,
    at,
    make_attack,
    make_capture,
    capture_lines,
    make_df,
    make_log_df,
    make_record,
    make_separable_training_rows,
    make_snapshot,
    write,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_before_commit, crash_before_every_commit


def test_table_setup_is_idempotent(spark, folder):
    tables = ResultTables(spark, folder)
    log_df = make_log_df(
        spark, [write(), make_attack(), write(1, prediction=None), write(dst_ip=None)]
    )
    rates_df = make_df(
        spark,
        [make_snapshot(1, 0, rate_a=300.5), make_snapshot(2, 0)],
        RATE_SNAPSHOTS_SCHEMA,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            loading.set_up_tables(tables, log_df, rates_df, rates_df.limit(1))
        ) == [
            ("all_predictions", 4, 1, 1, 2),
            ("count_attack", 2, 0, 0, 2),
            ("count_traffic", 1, 0, 0, 1),
            ("pred_accuracy", 0, 0, 0, 0),
        ]
    assert read_stored_table(spark, f"{folder}/refused/all_predictions").count() == 1
    panel_df = dashboard.build_rate_panel(tables, SERVERS).where("over_limit")
    assert collect_sorted_rows(
        panel_df, "slot", "attacks_per_sec", "traffic_per_sec"
    ) == [("a", None, 300.5)]
    accuracy_df = dashboard.build_accuracy_panel(tables, CLASSES)
    assert collect_sorted_rows(accuracy_df, "row_name", "class_1", "class_2")[0] == (
        "Accuracy",
        "0.0%",
        "100.0%",
    )


def test_daily_merge_handles_out_of_order_days_and_crashes(spark, folder):
    tables = ResultTables(spark, folder)
    next_day_row = make_attack(written_at=at(90_000))
    other_key_row = write(1)
    earlier_df = make_log_df(
        spark, [write(written_at=at(4_000)), other_key_row, write(flow_time=None)]
    )
    loading.merge_by_day(tables, make_log_df(spark, [next_day_row]))
    crash_before_commit(3, lambda: loading.merge_by_day(tables, earlier_df))
    loading.merge_by_day(tables, earlier_df)
    stored_ids = collect_sorted_rows(tables.all_predictions.read(), "write_id")
    assert stored_ids == [(next_day_row["write_id"],), (other_key_row["write_id"],)]
    assert read_stored_table(spark, f"{folder}/refused/daily").count() == 1


def test_republishing_overwrites_only_affected_windows(spark, folder):
    tables = ResultTables(spark, folder)
    publishing.publish_rates(
        tables, make_log_df(spark, [make_attack(0), make_attack(5)]), SERVERS
    )
    publishing.publish_rates(tables, make_log_df(spark, [write(5), write(9)]), SERVERS)
    columns = "taken_at", "rate_a"
    assert collect_sorted_rows(tables.count_attack.read(), *columns) == [
        (at(5), 0.2),
        (at(10), 0.0),
    ]
    assert collect_sorted_rows(tables.count_traffic.read(), *columns) == [
        (at(5), 0.2),
        (at(10), 0.4),
    ]


def test_rate_panel_reads_only_latest_date_partition(spark, folder):
    tables = ResultTables(spark, folder)
    assert (
        collect_sorted_rows(
            dashboard.build_rate_panel(tables, SERVERS), "traffic_per_sec"
        )
        == [(None,)] * 13
    )
    publishing.publish_rates(
        tables, make_log_df(spark, [make_attack(0), write(3_600)]), SERVERS
    )
    panel_df = dashboard.build_rate_panel(tables, SERVERS)
    assert collect_sorted_rows(panel_df, "slot", "attacks_per_sec", "traffic_per_sec")[
        0
    ] == ("a", 0.0, 0.2)
    assert all("2025-05-01" in path for path in panel_df.inputFiles())


def test_complete_only_requires_an_attack_on_every_server(spark, folder):
    tables = ResultTables(spark, folder)
    flows = [
        make_attack(second, dst_ip=server) for second in (0, 5) for server in SERVERS
    ]
    flows[-1]["prediction"] = 0.0
    publishing.publish_rates(
        tables, make_log_df(spark, flows), SERVERS, complete_only=True
    )
    assert collect_sorted_rows(tables.count_traffic.read(), "taken_at") == [(at(5),)]


def test_flows_with_invalid_timestamps_are_quarantined(spark, folder):
    flows_df = make_log_df(
        spark, [write(), write(flow_time="31/02/2025 00:00:00"), write(flow_time=None)]
    )
    assert collect_sorted_rows(
        publishing.compute_destination_rates(flows_df, folder), "flows"
    ) == [(1,)]
    assert collect_sorted_rows(read_stored_table(spark, folder), "flow_time") == [
        (None,),
        ("31/02/2025 00:00:00",),
    ]


def test_pipeline_recovers_from_crash_at_every_stage(spark, folder):
    files = {
        1: make_capture(
            [make_record(), make_record(second=1), make_record(Destination="10.0.0.9")]
        ),
        2: make_capture([make_record("Flood", Label="Sweep")]),
    }
    lines_df = capture_lines(spark, files)
    training_df = make_df(spark, make_separable_training_rows(), TRAINING_FLOWS_SCHEMA)
    report_df = crash_before_every_commit(
        lambda: run_system(
            lines_df, training_df, SERVERS, folder, settings=ForestSettings(trees=5)
        )
    )
    assert collect_sorted_rows(report_df)[:2] == [
        (SERVER_A, 3, 2, 1, 1),
        (SERVER_B, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "servers", [[], [("x", "a"), ("y", "a")], [*SERVERS.items(), ("z", "n")]]
)
def test_invalid_server_list_is_rejected(spark, tmp_path, servers):
    with pytest.raises(ValueError):
        read_servers(spark, write_tables(tmp_path, {"servers": servers}))
