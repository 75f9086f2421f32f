"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count
from time import monotonic, sleep
from typing import ClassVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowsentry.session import cached, session_setting
from flowsentry.sources.topics import FolderTopic, Topic
from flowsentry.storage.files import Files
from flowsentry.storage.scratch import Steps
from flowsentry.storage.tables import BatchId
from flowsentry.streaming.pacing import split_into_capped_batches

BATCH_SECONDS = 5

# Rate-limited sub-batches of Spark micro-batch n are numbered starting at n times this value.
_BATCHES_PER_TRIGGER = 10_000_000


class Paused(Exception):
    """Raised to stop a stream once it has processed the requested number of batches."""


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results under ``output``.

    Restarting with the same folder resumes from the checkpoint. The last batch may be replayed
    through :meth:`store`, so every write uses the batch ID to stay idempotent.
    """

    spark: SparkSession
    output: str

    # Output mode for jobs whose :meth:`transform` aggregates: "append", "update" or "complete".
    state_mode: ClassVar[str | None] = None

    # Default SQL settings for this job's state. Session settings take precedence.
    state_settings: ClassVar[Mapping[str, str]] = {}

    @property
    def checkpoint(self) -> str:
        return f"{self.output}/_checkpoints/{type(self).__name__}"

    def transform(self, source: DataFrame) -> DataFrame:
        """Transform the source before it is passed to :meth:`store`."""
        return source

    @abstractmethod
    def store(self, df: DataFrame, batch: BatchId) -> None:
        """Write one micro-batch of :meth:`transform` output."""

    def start(
        self, source: DataFrame | Topic, batch_seconds: float | None = BATCH_SECONDS
    ) -> StreamingQuery:
        """Trigger a batch every ``batch_seconds``; if None, process the available data and stop.

        Topics are read from the earliest offset, subject to their rate limit.
        """
        if isinstance(source, FolderTopic):
            return self._start_capped(source, batch_seconds)
        stream = source if isinstance(source, DataFrame) else source.stream()
        return self._start(self.transform(stream), self._handle, batch_seconds)

    def work_off(self, topic: FolderTopic, max_batches: int | None = None) -> None:
        """Drain a topic's backlog without pausing, stopping after ``max_batches`` if set."""
        try:
            self._start_capped(topic, None, max_batches).awaitTermination()
        except StreamingQueryException as error:
            if f"{Paused.__module__}.{Paused.__name__}" not in str(error):
                raise

    def _start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        batch_seconds: float | None,
    ) -> StreamingQuery:
        trigger = {"availableNow": True}
        if batch_seconds is not None:
            trigger = {"processingTime": f"{batch_seconds} seconds"}
        writer = (
            stream.writeStream.foreachBatch(batch_handler)
            .outputMode(self.state_mode or "append")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with ExitStack() as stack:
            for name, value in self.state_settings.items():
                stack.enter_context(session_setting(stream.sparkSession, name, value))
            return writer.start()

    def _start_capped(
        self,
        topic: FolderTopic,
        batch_seconds: float | None,
        max_batches: int | None = None,
    ) -> StreamingQuery:
        """Start a query that splits the new files Spark discovers into rate-limited sub-batches.

        Sub-batches start at least ``batch_seconds`` apart. Their completion is tracked with marker
        files next to the checkpoint.
        """
        if self.state_mode:
            raise ValueError(
                "a job with state cannot keep a rate cap on a folder topic"
            )
        fs, batch_counter, next_start_time = (
            Files(self.spark, self.output),
            count(),
            monotonic(),
        )

        def process_trigger(positions: DataFrame, trigger_id: int) -> None:
            nonlocal next_start_time
            with Steps(positions.sparkSession, "offsets") as intermediates:
                readers = split_into_capped_batches(
                    positions, topic.limit.per_partition, intermediates
                )
                for batch_number, reader in enumerate(
                    readers, trigger_id * _BATCHES_PER_TRIGGER
                ):
                    if fs.exists(
                        marker_path := f"{self.checkpoint}-done/{batch_number}"
                    ):
                        continue
                    if next(batch_counter) == max_batches:
                        raise Paused
                    sleep(max(next_start_time - monotonic(), 0))
                    next_start_time = monotonic() + (batch_seconds or 0)
                    self.store(self.transform(reader()), self._batch(batch_number))
                    if reader is not readers[-1]:
                        fs.create(marker_path, b"")

        return self._start(topic.positions(), process_trigger, batch_seconds)

    def _batch(self, batch_number: int) -> BatchId:
        return BatchId(
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_number,
        )

    def _handle(self, df: DataFrame, batch_number: int) -> None:
        """Store a micro-batch unless it is empty.

        Spark commits streaming state as the batch is consumed. A stateful batch is therefore fully
        materialized first, even on a replay where all of its writes have already been applied.
        """
        if self.state_mode:
            with cached(df):
                if df.count():
                    self.store(df, self._batch(batch_number))
        elif not df.isEmpty():
            self.store(df, self._batch(batch_number))
