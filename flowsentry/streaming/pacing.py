"""Rate limiting for folder topics, whose source can only limit batches at file granularity."""

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from flowsentry.functions.numbers import integer_divide
from flowsentry.operators.ordering import running_totals
from flowsentry.schemas import FLOW_MESSAGES_SCHEMA, TIME
from flowsentry.sources.topics import read_message_files
from flowsentry.storage.scratch import Steps

_OFFSET_RANGE_KEY = ["file", "topic_partition"]
_OFFSET_BLOCK_BITS = 14
_MAX_PUSHDOWN_RANGES = 32


def oldest_backlog_time(messages: DataFrame) -> Column:
    """Return the send time of the oldest message deferred by the rate limit, or null if none is known."""
    return (
        col("backlog_since")
        if "backlog_since" in messages.columns
        else lit(None).cast(TIME)
    )


def _compute_offset_ranges(positions: DataFrame, max_per_partition: int) -> DataFrame:
    """Compute the offset range per file and topic partition for each zero-based ``batch``."""
    numbered_df = running_totals(
        positions.groupBy(*_OFFSET_RANGE_KEY, "log_offset").agg(
            count("*").alias("messages"), F.min("sent_at").alias("sent_at")
        ),
        keys=["topic_partition"],
        block=shiftright("log_offset", _OFFSET_BLOCK_BITS),
        order=["log_offset", "file"],
        totals={"nth": col("messages")},
    )
    return numbered_df.groupBy(
        integer_divide(col("nth") - 1, max_per_partition).alias("batch"),
        *_OFFSET_RANGE_KEY
    ).agg(
        F.min("log_offset").alias("first"),
        F.max("log_offset").alias("last"),
        F.min("sent_at").alias("since"),
    )


def _read_batch(ranges: DataFrame, batch: int) -> DataFrame:
    """Read a batch's messages, scanning only its files and pushing down its offset predicates."""
    in_batch = col("batch") == batch
    offset = col("log_offset")
    bucket_id = when(
        in_batch, pmod(xxhash64("topic_partition"), lit(_MAX_PUSHDOWN_RANGES))
    )
    buckets = (
        ranges.where(col("batch").between(batch, batch + 1))
        .groupBy(bucket_id)
        .agg(
            collect_set(when(in_batch, col("file"))).alias("files"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("since").cast("string").alias("since"),
        )
        .collect()
    )
    pushdown_filters = (
        offset.between(bucket.first, bucket.last) for bucket in buckets if bucket.files
    )
    backlog_since = next((bucket.since for bucket in buckets if not bucket.files), None)
    return (
        read_message_files(
            ranges.sparkSession, {file for bucket in buckets for file in bucket.files}
        )
        .where(reduce(or_, pushdown_filters, lit(False)))
        .join(ranges.where(in_batch), _OFFSET_RANGE_KEY)
        .where(offset.between(col("first"), col("last")))
        .select(
            *FLOW_MESSAGES_SCHEMA.names,
            lit(backlog_since).cast(TIME).alias("backlog_since")
        )
    )


def split_into_capped_batches(
    positions: DataFrame, max_per_partition: int, intermediates: Steps
) -> list[Callable[[], DataFrame]]:
    """Split new messages into offset-ordered batches of at most ``max_per_partition`` per partition.

    Batch boundaries depend only on ``positions``, so payloads are never sorted or copied and the
    split is deterministic for a given set of files. Returns one reader function per batch.
    """
    partition_sizes = positions.groupBy("topic_partition").agg(
        count("*").alias("size"), collect_set("file").alias("files")
    )
    partition_files = partition_sizes.select("size", explode("files").alias("file"))
    largest_partition_size, files = partition_files.agg(
        F.max("size"), collect_set("file")
    ).first()
    if not files:
        return []
    if largest_partition_size <= max_per_partition:
        return [lambda: read_message_files(positions.sparkSession, files).drop("file")]
    ranges = intermediates.save(
        _compute_offset_ranges(positions, max_per_partition).orderBy("batch")
    )
    return [
        partial(_read_batch, ranges, batch)
        for batch in range(-(-largest_partition_size // max_per_partition))
    ]
