"""Tests for reading capture files and selecting the lines to publish."""

import gzip

import pytest

from flowsentry.jobs.ingest import (
    REJECTED_LINES_SCHEMA,
    ResumableIngest,
    publish_captures,
    select_replay,
)
from flowsentry.operators import captures
from flowsentry.operators.capping import LineCap
from flowsentry.schemas import CAPTURE_LINES_SCHEMA
from flowsentry.session import session_setting
from flowsentry.sources.capture_files import (
    read_capture_files,
    read_next_captures,
    write_capture_files,
)
from flowsentry.sources.tables import read_table
from flowsentry.sources.topics import FolderTopic
from flowsentry.storage.files import read_appended
from flowsentry.storage.tables import read_stored_table
from tests.support.build import (
    HEADERS,
    make_capture,
    capture_lines,
    make_df,
    make_record,
)
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_before_commit


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" if line_no % 7 else "" for line_no in range(1, 3_000)]
    (tmp_path / "long.csv").write_bytes("\n".join(lines).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_capture_files(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_plain_and_compressed_files_are_read_as_separate_captures(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\nb\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"c\nd\n"))
    lines_df = read_capture_files(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_text", "line_no") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("d", 2),
    ]
    assert len(set(collect_sorted_rows(lines_df, "file_id"))) == 2


def test_multipart_captures_round_trip_in_order(spark, folder):
    lines_df = capture_lines(
        spark, {-1: [str(i) for i in range(900)], 8: ["a", "", "b\r"]}
    )
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", "100"):
        write_capture_files(lines_df, f"{folder}/captures")
    reloaded_df = read_capture_files(spark, f"{folder}/captures")
    assert collect_sorted_rows(reloaded_df, *lines_df.columns) == collect_sorted_rows(
        lines_df
    )


def test_shuffle_join_fallback_matches_broadcast_join(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "capture_lines")
    broadcast_df = captures.validate_lines(lines_df)
    shuffled_df = captures.validate_lines(lines_df, max_broadcast_files=1)
    assert collect_sorted_rows(
        shuffled_df, *broadcast_df.columns
    ) == collect_sorted_rows(broadcast_df)


def test_every_data_line_is_published_or_quarantined_once(spark, folder):
    valid_lines = make_capture([make_record(), make_record()])
    lines_df = capture_lines(
        spark,
        {1: [*valid_lines, "", "1,2"], 2: make_capture([make_record()], HEADERS[1:])},
    )
    topic = FolderTopic(spark, f"{folder}/topic")
    for _ in range(2):
        publish_captures(lines_df, topic, f"{folder}/rejected", "monday")
    assert collect_sorted_rows(topic.read(), "topic_partition", "log_offset") == [
        (1, 2),
        (1, 3),
    ]
    rejected_df = read_appended(spark, f"{folder}/rejected", REJECTED_LINES_SCHEMA)
    assert collect_sorted_rows(rejected_df, "file_id", "line_no", "reason") == [
        (1, 4, "blank_line"),
        (1, 5, "short_line"),
        (2, 2, "missing_column"),
    ]


@pytest.mark.parametrize("limit", [0, 4, 6, 99])
def test_replay_selects_first_data_lines_up_to_limit(spark, folder, limit):
    files = {-5: [1, 2, 70_000, 70_001, 200_000], 3: [9], 5_000: [4, 5, 6, 90_000]}
    rows = [
        (file_id, line_no, "text")
        for file_id, line_nos in files.items()
        for line_no in line_nos
    ]
    progress_df = select_replay(
        make_df(spark, reversed(rows), CAPTURE_LINES_SCHEMA), folder, limit
    )

    data_positions = [
        (file_id, line_no)
        for file_id, line_nos in files.items()
        for line_no in line_nos[1:]
    ]
    selected = collect_sorted_rows(
        read_stored_table(spark, folder), "file_id", "line_no", "running_no"
    )
    assert selected == [
        (*position, i) for i, position in enumerate(data_positions[:limit], start=1)
    ]
    resume_line_nos = dict(reversed(data_positions[limit:]))
    assert collect_sorted_rows(
        progress_df, "file_id", "lines_before", "resume_line_no"
    ) == [
        (file_id, lines_before, resume_line_nos.get(file_id))
        for file_id, lines_before in zip(files, (0, 4, 4))
    ]


def test_line_cap_preserves_headers(spark):
    lines_df = capture_lines(spark, {1: ["h1", "a", "b"], 2: ["h2", "c", "d"]})
    capped_df = LineCap(lines_df, 3).with_headers()
    assert [text for *_, text in collect_sorted_rows(capped_df)] == [
        "h1",
        "a",
        "b",
        "h2",
        "c",
    ]


def test_crashed_run_is_retried_with_original_limit(spark, folder):
    lines_df = capture_lines(
        spark,
        {
            1: [*make_capture([make_record()] * 3), "cut"],
            2: make_capture([make_record()]),
        },
    )
    job = ResumableIngest(
        FolderTopic(spark, f"{folder}/topic"), f"{folder}/rejected", "monday"
    )
    crash_before_commit(4, lambda: job.run(lines_df, limit=2))
    runs = [
        run._replace(published_per_sec=0)
        for run in iter(lambda: job.run(lines_df, 9), None)
    ]
    assert runs == [(1, 2, 0, 0, 1, 4), (2, 2, 1, 0, None, None)]
    published = collect_sorted_rows(job.topic.read(), "topic_partition", "log_offset")
    assert published == [(1, 2), (1, 3), (1, 4), (2, 2)]


@pytest.fixture
def archive(tmp_path):
    """Write gzipped captures 1 to 9 with two data lines each, except capture 3, which is empty."""
    (archive_dir := tmp_path / "archive").mkdir()
    for day in range(1, 10):
        text = "\n".join(make_capture([make_record()] * 2)) if day != 3 else ""
        (archive_dir / f"day [{day}] 100%.csv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    return str(archive_dir)


def test_bounded_read_skips_completed_captures_and_limits_lookahead(spark, archive):
    lines_df = read_next_captures(spark, archive, begun_id=2, data_lines=3)
    assert collect_sorted_rows(lines_df.select("file_id").distinct()) == [
        (2,),
        (4,),
        (5,),
        (6,),
        (7,),
    ]


def test_bounded_runs_over_files_publish_every_line_once(spark, folder, archive):
    job = ResumableIngest(
        FolderTopic(spark, f"{folder}/topic"), f"{folder}/rejected", "monday"
    )
    runs = [job.run_on_files(spark, archive, limit) for limit in (4, 3, 9)]
    assert [run._replace(published_per_sec=0) for run in runs] == [
        (1, 4, 0, 0, 4, 2),
        (2, 3, 0, 0, 5, 3),
        (3, 9, 0, 0, None, None),
    ]
    assert job.run_on_files(spark, archive) is None
    published = collect_sorted_rows(job.topic.read(), "topic_partition", "log_offset")
    assert published == [
        (file_id, line_no) for file_id in (1, 2, *range(4, 10)) for line_no in (2, 3)
    ]


def test_ingest_returns_none_for_empty_archive(spark, tmp_path):
    (archive_dir := tmp_path / "empty").mkdir()
    job = ResumableIngest(
        FolderTopic(spark, f"{tmp_path}/topic"), f"{tmp_path}/rejected", "monday"
    )
    assert job.run_on_files(spark, str(archive_dir)) is None
