"""Fault injection helpers that crash jobs just before a commit."""

from collections.abc import Callable, Iterable
from itertools import count
from typing import TypeVar
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from flowsentry.storage.files import Files, append_once, watch_appended
from flowsentry.streaming.job import StreamJob

Result = TypeVar("Result")

_MAX_CRASHES = 25
_delivery_ids = count()


class StagedStop(Exception):
    """Raised to simulate a process crash."""


def _retry_until_done(run: Callable[[], Result]) -> Result:
    for _ in range(_MAX_CRASHES):
        try:
            return run()
        except StagedStop:
            continue
        except StreamingQueryException as error:
            if StagedStop.__name__ not in str(error):
                raise
    pytest.fail("the job makes no progress between its stops")


def crash_before_commit(commit_number: int, run: Callable[[], object]) -> None:
    """Call ``run`` once, crashing it just before commit ``commit_number`` (1-based)."""
    original_move = Files.move
    commit_counter = count(1)

    def move_or_crash(fs: Files, source: str, target: str) -> None:
        if next(commit_counter) == commit_number:
            raise StagedStop(target)
        original_move(fs, source, target)

    with patch.object(Files, "move", move_or_crash), pytest.raises(StagedStop):
        run()


def crash_before_every_commit(run: Callable[[], Result]) -> Result:
    """Retry ``run`` until it completes, crashing it once just before each commit."""
    original_move = Files.move
    attempted_targets = set()

    def crash_on_first_attempt(fs: Files, source: str, target: str) -> None:
        if target not in attempted_targets:
            attempted_targets.add(target)
            raise StagedStop(target)
        original_move(fs, source, target)

    with patch.object(Files, "move", crash_on_first_attempt):
        result = _retry_until_done(run)
    assert attempted_targets
    return result


def work_off(job: StreamJob, source_df: DataFrame) -> None:
    job.start(source_df, batch_seconds=None).awaitTermination()


def run_with_batch_replay(job: StreamJob, source_df: DataFrame) -> None:
    """Force a replay of each batch by crashing after it is stored but before Spark commits it."""
    original_store = type(job).store
    stored_batches = set()

    def store_and_crash(self: StreamJob, batch_df: DataFrame, batch) -> None:
        original_store(self, batch_df, batch)
        if batch not in stored_batches:
            stored_batches.add(batch)
            raise StagedStop(batch)

    with patch.object(type(job), "store", store_and_crash):
        _retry_until_done(lambda: work_off(job, source_df))


def append_stream_input(job: StreamJob, df: DataFrame) -> DataFrame:
    """Append rows to the job's test input and return that input as a stream."""
    input_path = f"{job.output}/test_input"
    append_once(df, input_path, str(next(_delivery_ids)))
    return watch_appended(job.spark, input_path, df.schema)


def feed_batches_with_replay(job: StreamJob, batches: Iterable[DataFrame]) -> None:
    """Deliver every batch twice, restarting the job before each delivery."""
    for batch_df in batches:
        run_with_batch_replay(job, append_stream_input(job, batch_df))
