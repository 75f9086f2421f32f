"""Publish capture lines as messages and decode messages into flow records."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from flowsentry.functions.times import event_time
from flowsentry.operators import captures
from flowsentry.operators.capping import LineCap, select_lines_from
from flowsentry.operators.messages import (
    decode_messages,
    parse_messages,
    filter_malformed_messages,
)
from flowsentry.schemas import INT, LONG, RECORD_COLUMNS, STRING, schema_of
from flowsentry.sources.capture_files import read_next_captures
from flowsentry.sources.topics import Topic
from flowsentry.storage.commits import CommitLog
from flowsentry.storage.files import append_once
from flowsentry.storage.scratch import Steps
from flowsentry.storage.tables import store

REPLAY_LIMIT = 10_000_000

REJECTED_LINES_SCHEMA = schema_of(
    file_id=LONG,
    line_no=LONG,
    reason=STRING,
    field_count=INT,
    fields_needed=INT,
    line_text=STRING,
)


def publish_captures(
    lines: DataFrame, topic: Topic, quarantine_path: str, delivery_id: str
) -> tuple[int, int]:
    """Publish valid lines as cleaned JSON messages, quarantine the rest, and return both counts.

    Each line is split only once. ``delivery_id`` is the idempotency key for this set of lines, so
    rerunning the job writes no duplicates.
    """
    with Steps(lines.sparkSession, "ingest") as intermediates:
        routed = intermediates.save(
            captures.route_lines(captures.validate_lines(lines), delivery_id)
        )
        messages, rejects = (
            routed.where(col(name).isNotNull()).select(f"{name}.*")
            for name in routed.columns
        )
        append_once(rejects, quarantine_path, delivery_id)
        topic.publish(messages, delivery_id)
        return tuple(
            routed.agg(count("message.log_offset"), count("reject.line_no")).first()
        )


class IngestRun(NamedTuple):
    """Metrics and resume position of a bounded run. The position is None after the final run."""

    run_no: int
    published: int
    quarantined: int
    published_per_sec: float
    resume_file_id: int | None
    resume_line_no: int | None


@dataclass(frozen=True)
class ResumableIngest:
    """Publishes one delivery of captures in bounded runs, each resuming where the last stopped.

    A run is committed to a log under the quarantine path once its outputs are written. An
    interrupted run is retried with its original limit, so no line is lost or published twice. The
    delivery's captures must not change between runs.
    """

    topic: Topic
    quarantine: str
    delivery: str

    def name_of(self, run_no: int) -> str:
        """Return the idempotency key for a run's writes to the topic and the quarantine."""
        return f"{self.delivery}-{run_no:06d}"

    def run(self, lines: DataFrame, limit: int = REPLAY_LIMIT) -> IngestRun | None:
        """Ingest the next ``limit`` data lines by file and line. Return None if none remain."""
        return self._run(
            lines.sparkSession, lambda resume_file_id, line_limit: lines, limit
        )

    def run_on_files(
        self, spark: SparkSession, captures_dir: str, limit: int = REPLAY_LIMIT
    ) -> IngestRun | None:
        """Like :meth:`run`, but read only the next few capture files, in file name order."""
        return self._run(spark, partial(read_next_captures, spark, captures_dir), limit)

    def _run(
        self,
        spark: SparkSession,
        read_lines: Callable[[int | None, int], DataFrame],
        limit: int,
    ) -> IngestRun | None:
        if limit < 1:
            raise ValueError("a run must take at least one line")
        start_time = time.perf_counter()
        log_dir = f"{self.quarantine}/_runs/{self.delivery}"
        start_log, commit_log = (
            CommitLog(spark, f"{log_dir}/{n}") for n in ("begun", "done")
        )
        run_no = commit_log.latest() + 1
        last_run = IngestRun(**commit_log.state(run_no - 1)) if run_no > 1 else None
        if last_run and last_run.resume_file_id is None:
            return None
        if start_log.latest() < run_no:
            start_log.add(run_no, {"limit": limit})
        limit = start_log.state(run_no)["limit"]
        lines = read_lines(last_run.resume_file_id if last_run else None, limit)
        if last_run:
            lines = select_lines_from(
                lines, last_run.resume_file_id, last_run.resume_line_no
            )
        cap = LineCap(lines, limit)
        with Steps(spark, "run") as intermediates:
            batch_df = intermediates.save(cap.with_headers())
            counts = publish_captures(
                batch_df, self.topic, self.quarantine, self.name_of(run_no)
            )
        if not any(counts):
            return None
        throughput = counts[0] / (time.perf_counter() - start_time)
        report = IngestRun(
            run_no, *counts, throughput, *(cap.first_left_out() or (None, None))
        )
        commit_log.add(run_no, report._asdict())
        return report


def quarantine_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine and return the lines that fail validation, without publishing anything."""
    return store(
        captures.select_rejected_lines(captures.validate_lines(lines)), quarantine_path
    )


def select_replay(
    lines: DataFrame, location: str, limit: int = REPLAY_LIMIT
) -> DataFrame:
    """Number and store the first ``limit`` data lines, and return each file's resume position."""
    cap = LineCap(lines, limit)
    return cap.progress(store(cap.selected(), location))


def decode_topic(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine malformed messages and return all messages as typed flow records."""
    store(
        filter_malformed_messages(parse_messages(messages, titles=())), quarantine_path
    )
    return decode_messages(messages).select(
        "message_id",
        "readable",
        *RECORD_COLUMNS.values(),
        event_time(col("flow_time")).alias("event_time"),
    )
