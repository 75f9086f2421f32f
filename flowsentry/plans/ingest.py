"""Queries on capture files and on the message topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from flowsentry.jobs import ingest
from flowsentry.operators import captures, messages
from flowsentry.schemas import INT, LONG, RECORD_COLUMNS, schema_of
from flowsentry.session import create_summary_df
from flowsentry.sources.tables import read_table
from flowsentry.sources.topics import FolderTopic
from flowsentry.storage.scratch import scratch_folder

_RUNS = schema_of(
    run_no=INT,
    data_lines=LONG,
    published=LONG,
    quarantined=LONG,
    resume_file_id=LONG,
    resume_line_no=LONG,
)


def ingest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the capture lines as JSON messages, then read them back and decode them."""
    folder = scratch_folder(spark, "ingest")
    topic = FolderTopic(spark, f"{folder}/topic")
    lines = read_table(spark, data_dir, "capture_lines")
    ingest.publish_captures(lines, topic, f"{folder}/rejected", "captures")
    return messages.parse_messages(topic.read(), number_type="double").select(
        col("topic_partition").alias("file_id"),
        col("log_offset").alias("line_no"),
        *RECORD_COLUMNS.values(),
    )


def resolve_capture_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each required column in every capture file."""
    return captures.build_header_report(read_table(spark, data_dir, "capture_lines"))


def capture_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture lines rejected during ingestion, with the rejection reason."""
    lines = read_table(spark, data_dir, "capture_lines")
    return ingest.quarantine_rejects(lines, scratch_folder(spark, "rejected"))


def numeric_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the capture values replaced with 0 during ingestion, by feature and reason."""
    lines = read_table(spark, data_dir, "capture_lines")
    return captures.build_cleaning_report(captures.validate_lines(lines))


def capped_replay(
    spark: SparkSession, data_dir: str, limit: int = ingest.REPLAY_LIMIT
) -> DataFrame:
    """Select the first ``limit`` capture records and report each file's resume position."""
    lines = read_table(spark, data_dir, "capture_lines")
    return ingest.select_replay(lines, scratch_folder(spark, "selected"), limit)


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all captures in runs of at most a third of the data lines, and summarize each run."""
    folder = scratch_folder(spark, "ingest")
    lines = read_table(spark, data_dir, "capture_lines")
    job = ingest.ResumableIngest(
        FolderTopic(spark, f"{folder}/topic"), f"{folder}/rejected", "run"
    )
    (data_line_count,) = lines.agg(count("*") - count_distinct("file_id")).first()
    limit = min(ingest.REPLAY_LIMIT, max(-(-data_line_count // 3), 1))

    def summarize_run(run: ingest.IngestRun) -> tuple:
        output_paths = (
            f"{root}/{job.name_of(run.run_no)}"
            for root in (job.topic.folder, job.quarantine)
        )
        output_counts = (spark.read.parquet(path).count() for path in output_paths)
        processed_count = run.published + run.quarantined
        return (
            run.run_no,
            processed_count,
            *output_counts,
            run.resume_file_id,
            run.resume_line_no,
        )

    return create_summary_df(
        spark, map(summarize_run, iter(partial(job.run, lines, limit), None)), _RUNS
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages into typed flow records and flag the malformed ones."""
    raw_messages = read_table(spark, data_dir, "flow_messages")
    return ingest.decode_topic(raw_messages, scratch_folder(spark, "unreadable"))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages per second, volume and missing offsets for each topic partition."""
    return messages.compute_topic_throughput(
        read_table(spark, data_dir, "flow_messages")
    )
