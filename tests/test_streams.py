"""Tests for streaming jobs, restarting each job after every micro-batch and replaying that batch."""

import pytest
from pyspark.sql.functions import udf

from flowsentry.jobs import dashboard
from flowsentry.schemas import FLOW_MESSAGES_SCHEMA, RATE_SNAPSHOTS_SCHEMA
from flowsentry.sources.capture_files import watch_capture_files
from flowsentry.sources.topics import BatchLimit, FolderTopic
from flowsentry.storage.tables import BatchId
from flowsentry.streaming import alerts, delivery, metrics
from flowsentry.streaming.ingest import CaptureIngest
from tests.support.build import (
    CLASSES,
    SERVER_A,
    SERVER_B,
    SERVERS,
    HEADERS,
    at,
    make_attack,
    make_capture,
    make_df,
    make_log_df,
    make_message,
    messages,
    make_record,
    make_snapshot,
    write,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import (
    append_stream_input,
    feed_batches_with_replay,
    crash_before_every_commit,
    work_off,
    run_with_batch_replay,
)


def feed_log(job, *batches):
    feed_batches_with_replay(job, (make_log_df(job.spark, rows) for rows in batches))


def test_publishes_capture_files_on_arrival(spark, tmp_path):
    job = CaptureIngest(spark, str(tmp_path), FolderTopic(spark, f"{tmp_path}/topic"))
    source = watch_capture_files(spark, f"{tmp_path}/captures")
    files = {
        "a.csv": [*make_capture([make_record()]), "cut"],
        "b.csv": make_capture([make_record()], HEADERS[::-1]),
    }
    for name, lines in files.items():
        (tmp_path / "captures" / name).write_text("\n".join(lines))
        run_with_batch_replay(job, source)
    first, second = collect_sorted_rows(job.topic.read(), "payload")
    assert first == second
    assert collect_sorted_rows(job.rejected(), "line_no", "reason", "line_text") == [
        (3, "short_line", "cut")
    ]


def test_size_limited_batch_reads_whole_captures_and_preserves_bom(spark, tmp_path):
    job = CaptureIngest(spark, str(tmp_path), FolderTopic(spark, f"{tmp_path}/topic"))
    header, line = make_capture([make_record()])
    parts = {"1/a": "", "1/b": header, "1/c": line, "2/a": f"\ufeff{header}\n{line}\n"}
    for name, text in parts.items():
        (path := tmp_path / f"captures/file_id={name}").parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_text(text)
    work_off(job, watch_capture_files(spark, f"{tmp_path}/captures", batch_bytes=1))
    assert collect_sorted_rows(job.topic.read(), "topic_partition", "log_offset") == [
        (1, 2)
    ]
    assert collect_sorted_rows(job.rejected(), "file_id", "reason") == [
        (2, "missing_column")
    ]


def test_accuracy_excludes_overwritten_predictions(spark, folder):
    job = metrics.StoredAccuracy(spark, folder, CLASSES)
    job.load(make_log_df(spark, [write(0), write(1), write(flow_time="never")]))
    stale_write = make_attack(1, written_at=at(0))
    updates = [
        make_attack(0, written_at=at(3_600)),
        write(flow_time="never", written_at=at(3_700)),
    ]
    updates[1]["prediction"] = 1.0
    feed_log(job, [stale_write, *updates, write(src_ip=None, written_at=at(11_000))])
    assert collect_sorted_rows(job.hourly_panels()) == [
        (at(3_600), 1, "Benign", 3, 3, 100.0),
        (at(7_200), 1, "Benign", 2, 1, 50.0),
        (at(7_200), 2, "Flood", 1, 1, 100.0),
        (at(14_400), 1, "Benign", 2, 1, 50.0),
        (at(14_400), 2, "Flood", 1, 1, 100.0),
    ]
    panel_df = dashboard.build_accuracy_panel(job.tables, CLASSES)
    assert collect_sorted_rows(panel_df, "row_name", "class_1", "class_2")[0] == (
        "Accuracy",
        "50.0%",
        "100.0%",
    )


def test_batch_is_read_once_for_table_and_once_for_rejected_rows(spark, folder):
    read_count = spark.sparkContext.accumulator(0)

    def count_read():
        read_count.add(1)
        return True

    count_read_udf = udf(count_read, "boolean").asNondeterministic()
    job = metrics.StoredAccuracy(spark, folder, CLASSES)
    job.load(make_log_df(spark, [write()]))
    batch_df = make_log_df(spark, [make_attack()]).where(count_read_udf())
    for _ in range(2):
        job.store(batch_df, BatchId("a", 0))
    assert read_count.value == 2
    assert collect_sorted_rows(job.hourly_panels()) == [
        (at(3_600), 1, "Flood", 1, 1, 100.0)
    ]


def test_panels_stay_correct_across_crashes_with_nulls_blanks_and_duplicates(
    spark, folder
):
    job = metrics.StoredAccuracy(spark, folder, CLASSES)
    blank_keys = {"flow_time": "", "src_ip": ""}
    rows = [
        write(0, flow_label="", **blank_keys),
        make_attack(3_600, **blank_keys),
        make_attack(7_200, dst_ip=None),
    ]
    crash_before_every_commit(lambda: job.load(make_log_df(spark, rows * 2)))
    assert collect_sorted_rows(job.table.read(), "flow_label") == [("Flood",)]

    job.store(make_log_df(spark, [write(10_800, flow_time=None)]), BatchId("a", 0))
    job.store(
        make_log_df(spark, [write(14_400, flow_label=None, **blank_keys)]),
        BatchId("a", 1),
    )
    assert collect_sorted_rows(job.hourly_panels()) == [
        (at(3_600), 1, "", 1, 0, 0.0),
        *((at(end), 1, "Flood", 1, 1, 100.0) for end in (7_200, 10_800, 14_400)),
    ]
    assert job.refused().count() == 3


def test_late_flow_updates_its_window(spark, folder):
    job = metrics.ServerRates(spark, folder, SERVERS)
    feed_log(
        job, [write(0), write(90_000)], [], [make_attack(4), write(flow_time=None)]
    )
    assert collect_sorted_rows(job.rates()) == [
        (at(0), SERVER_A, 2, 1, 0.4, 0.2, False),
        (at(90_000), SERVER_A, 1, 0, 0.2, 0.0, False),
    ]


def test_window_is_finalized_after_ten_second_watermark_delay(spark, folder):
    job = metrics.ClosedWindows(spark, folder, SERVERS)
    feed_log(job, [write(0), write(14)])
    assert collect_sorted_rows(job.windows()) == []
    feed_log(job, [make_attack(4), write(15)], [write(1)])
    assert collect_sorted_rows(job.windows()) == [(at(0), SERVER_A, 2, 1)]


def test_running_totals_stay_keyed_by_label_when_ranks_change(spark, folder):
    job = metrics.RunningAccuracy(spark, folder, CLASSES)
    first_batch = [write(), write(prediction=None), make_attack()]
    feed_log(
        job,
        first_batch,
        [make_attack(), make_attack(prediction=0.0), write(flow_label=None)],
    )
    assert collect_sorted_rows(job.totals()) == [
        ("Benign", 2, 1, 50.0, 2),
        ("Flood", 3, 2, 66.7, 1),
    ]
    assert collect_sorted_rows(
        job.tables.pred_accuracy.read(), "t7", "a7", "a1", "a3"
    ) == [
        (3, "66.7%", "50.0%", None),
        (5, "60.0%", "66.7%", None),
    ]


def test_upsert_ignores_stale_writes(spark, folder):
    job = metrics.PredictionUpserts(spark, folder)
    latest_write = write(written_at=at(60), flow_label=None, prediction=None)
    feed_log(
        job,
        [make_attack(), latest_write],
        [make_attack(written_at=at(59)), write(src_ip=None)],
    )
    stored_rows = collect_sorted_rows(
        job.table.read(), "write_id", "flow_label", "prediction"
    )
    assert stored_rows == [(latest_write["write_id"], None, None)]
    assert collect_sorted_rows(job.refused(), "src_ip") == [(None,)]


def test_counts_distinct_attackers_across_batches(spark, folder):
    job = metrics.AttackerEstimates(spark, folder, SERVERS)
    feed_log(
        job,
        [make_attack(60), make_attack(61, src_ip="")],
        [make_attack(0), write(0, src_ip="10.0.0.2")],
    )
    assert collect_sorted_rows(
        job.estimates(window_minutes=2), "window_start", "attacks", "attackers"
    ) == [
        (at(-60), 1, 1),
        (at(0), 3, 2),
        (at(60), 2, 2),
    ]


def test_late_attack_merges_two_sessions_across_midnight(spark, folder):
    job = alerts.AttackSessions(spark, folder)
    feed_log(
        job,
        [make_attack(3_300), make_attack(3_900), make_attack(4_201)],
        [make_attack(3_600, prediction=2.0)],
    )
    assert collect_sorted_rows(
        job.sessions(), "started_at", "ended_at", "attacks", "attack_kinds"
    ) == [
        (at(3_300), at(3_900), 3, 2),
        (at(4_201), at(4_201), 1, 1),
    ]


def test_open_alert_persists_across_restarts(spark, folder):
    job = alerts.OverloadAlerts(spark, folder, SERVERS)
    batches = [
        [make_snapshot(1, 0, rate_a=300.0), make_snapshot(2, 5, rate_a=301.0)],
        [make_snapshot(3, 10, rate_a=None), make_snapshot(4, 15, rate_a=999.0)],
        [make_snapshot(5, 20.5, rate_a=300.0, rate_b=400.0)],
    ]
    feed_batches_with_replay(
        job, (make_df(spark, rows, RATE_SNAPSHOTS_SCHEMA) for rows in batches)
    )
    assert collect_sorted_rows(
        job.alerts(), "server_ip", "snapshot_id", "alert", "overloaded_seconds"
    ) == [
        (SERVER_A, 2, "raised", None),
        (SERVER_A, 5, "cleared", 15.5),
        (SERVER_B, 5, "raised", None),
    ]
    assert collect_sorted_rows(job.open_alerts(), "server_ip") == [(SERVER_B,)]


def test_duplicate_payload_is_forwarded_once(spark, folder):
    job = delivery.MessageDeduplicator(
        spark, folder, FolderTopic(spark, f"{folder}/onward")
    )
    feed_batches_with_replay(
        job,
        [messages(spark, ["a", "a", "", None], 10), messages(spark, ["a", "A", ""])],
    )
    assert collect_sorted_rows(job.forward_to.read(), "payload") == [
        ("",),
        ("A",),
        ("a",),
    ]
    assert collect_sorted_rows(job.copies()) == [
        (0, 3, at(0), at(11)),
        (1, 1, at(1), at(1)),
        (2, 2, at(2), at(12)),
    ]


def test_deduplicator_uses_rocksdb_state_store_without_changing_session_config(
    spark, folder
):
    job = delivery.MessageDeduplicator(
        spark, folder, FolderTopic(spark, f"{folder}/onward")
    )
    query = job.start(
        append_stream_input(job, messages(spark, ["a"])), batch_seconds=None
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert all(spark.conf.get(name, None) is None for name in job.state_settings)


def test_backlog_is_processed_in_offset_order_within_rate_limit(spark, folder):
    offsets = [(0, 9_000 * i) for i in range(12)] + [(1, 2**33)]
    rows = [
        make_message(i, "{}" if i else "", topic_partition=partition, log_offset=offset)
        for i, (partition, offset) in enumerate(reversed(offsets))
    ]
    backlog_df = make_df(spark, rows, FLOW_MESSAGES_SCHEMA)
    output_topic = FolderTopic(spark, f"{folder}/onward")
    input_topic = FolderTopic(spark, f"{folder}/the topic", BatchLimit(rate_cap=1))
    input_topic.publish(backlog_df.repartition(2), "backlog")
    job = delivery.BacklogCatchUp(spark, folder, forward_to=output_topic)
    job.work_off(input_topic, max_batches=1)
    assert output_topic.read().count() == 6
    crash_before_every_commit(lambda: job.work_off(input_topic))
    assert collect_sorted_rows(job.offset_ranges()) == [
        (0, 0, 5, 5, 0, 36_000),
        (0, 1, 1, 0, 2**33, 2**33),
        (1, 0, 5, 5, 45_000, 81_000),
        (2, 0, 2, 2, 90_000, 99_000),
    ]
    assert collect_sorted_rows(output_topic.read()) == collect_sorted_rows(backlog_df)
