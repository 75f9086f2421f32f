"""Replay stored rows through a streaming job, to reprocess history or test restart recovery.

The rows are staged once, unchanged, in a few batches (``delivery`` partitions), which are then
moved one at a time into the job's input folder.
"""

import math
from collections import deque
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from flowsentry.operators.ordering import time_bucket
from flowsentry.session import session_setting
from flowsentry.sources.capture_files import watch_capture_files, write_capture_files
from flowsentry.sources.topics import FolderTopic
from flowsentry.storage.files import Files, watch_appended
from flowsentry.storage.scratch import temporary_scratch_folder

DELIVERIES = 3

# Starts a job on a stream, with the trigger interval passed as ``batch_seconds``.
StartJob = Callable[..., StreamingQuery]

_DELIVERY = "delivery"
_MIN_FILE_ROWS = 10_000

# By default, Spark launches one task per subfolder each time it lists new files.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Replay(AbstractContextManager):
    """Context manager for staged batches and their streaming source. Cleans up both on exit."""

    def __init__(
        self,
        spark: SparkSession,
        write_batches: Callable[[str], None],
        read_stream: Callable[[str], DataFrame],
    ):
        self._spark = spark
        with ExitStack() as cleanup:
            folder = cleanup.enter_context(temporary_scratch_folder(spark, "replay"))
            self._staged = f"{folder}/staged"
            self._watched = f"{folder}/watched"
            write_batches(self._staged)
            self._source: DataFrame | FolderTopic = read_stream(self._watched)
            self._cleanup = cleanup.pop_all()
        self._files = Files(spark, folder)
        batch_ids = map(int, self._files.partition_values(self._staged, _DELIVERY))
        self._waiting = deque(sorted(batch_ids))

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def as_topic(self) -> "Replay":
        """Expose the staged messages as a topic, so that jobs consume them under the rate limit."""
        self._source = FolderTopic(self._spark, self._watched)
        return self

    def play(self, start_job: StartJob, up_to: int | None = None) -> None:
        """Start the job, process the pending batches one at a time, and stop it.

        If ``up_to`` is given, batches with a higher ID remain pending.
        """
        spark = self._spark
        with session_setting(
            spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)
        ):
            query = start_job(self._source, batch_seconds=0)
            try:
                while self._waiting and (up_to is None or self._waiting[0] <= up_to):
                    partition = f"{_DELIVERY}={self._waiting.popleft()}"
                    self._files.move(
                        f"{self._staged}/{partition}", f"{self._watched}/{partition}"
                    )
                    query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()

    def play_with_restart(self, start_job: StartJob) -> None:
        """Replay all batches, restarting the job after the first, then clean up."""
        with self:
            self.play(start_job, up_to=min(self._waiting, default=0))
            self.play(start_job)


def replay_rows(
    df: DataFrame, batch_id: Column, columns: Sequence[str] = (), file_rows: int = 0
) -> Replay:
    """Stage rows as Parquet partitioned by ``batch_id``, selecting only ``columns`` if given.

    ``file_rows`` is the maximum number of rows per file; 0 means no limit.
    """
    spark = df.sparkSession
    batched_df = df.select(*(columns or df.columns), batch_id.alias(_DELIVERY))
    writer = batched_df.write.option("maxRecordsPerFile", file_rows).partitionBy(
        _DELIVERY
    )
    read_stream = partial(
        watch_appended, spark, schema=batched_df.drop(_DELIVERY).schema
    )
    return Replay(spark, writer.parquet, read_stream)


def replay_by_time(
    df: DataFrame,
    time_column: str,
    columns: Sequence[str] = (),
    deliveries: int = DELIVERIES,
) -> Replay:
    """Stage rows in equal-width time buckets, each with enough files to use all cores."""
    num_files = deliveries * df.sparkSession.sparkContext.defaultParallelism
    file_rows = max(math.ceil(df.count() / num_files), _MIN_FILE_ROWS)
    return replay_rows(
        df, time_bucket(df, time_column, deliveries), columns, file_rows=file_rows
    )


def replay_captures(lines: DataFrame, deliveries: int = DELIVERIES) -> Replay:
    """Stage capture lines as CSV files, keeping each capture within a single batch."""
    spark = lines.sparkSession
    batched_df = lines.withColumn(_DELIVERY, pmod(xxhash64("file_id"), lit(deliveries)))
    read_stream = partial(watch_capture_files, spark)
    return Replay(
        spark,
        lambda folder: write_capture_files(batched_df, folder, _DELIVERY),
        read_stream,
    )
