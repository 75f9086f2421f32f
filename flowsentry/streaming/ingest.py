"""Streaming ingestion of capture files into a topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flowsentry.jobs.ingest import REJECTED_LINES_SCHEMA, publish_captures
from flowsentry.sources.capture_files import list_new_captures, read_capture_files
from flowsentry.sources.topics import Topic
from flowsentry.storage.files import read_appended
from flowsentry.storage.scratch import temporary_scratch_folder
from flowsentry.storage.tables import BatchId
from flowsentry.streaming.job import StreamJob


@dataclass(frozen=True)
class CaptureIngest(StreamJob):
    """Publishes captures found by :func:`~flowsentry.sources.capture_files.watch_capture_files`.

    Each micro-batch contains whole captures, so ingestion matches the batch job exactly.
    """

    topic: Topic

    def store(self, df: DataFrame, batch: BatchId) -> None:
        if not (captures := list_new_captures(df)):
            return
        with temporary_scratch_folder(self.spark, "lines") as scratch_dir:
            lines = read_capture_files(df.sparkSession, captures, scratch_dir)
            publish_captures(lines, self.topic, f"{self.output}/rejected", batch.name)

    def rejected(self) -> DataFrame:
        return read_appended(
            self.spark, f"{self.output}/rejected", REJECTED_LINES_SCHEMA
        )
